WITH page AS (
    SELECT id, text, unnest(pages) AS p, generate_subscripts(pages, 1) AS page_no FROM ocr_docs
), region AS (
    SELECT id, text, page_no, p.id AS img, unnest(p.regions) AS r,
           generate_subscripts(p.regions, 1) AS word_no
    FROM page
)
SELECT region.id, page_no::INT AS page_no, word_no::INT AS word_no, img, r.start AS start,
       r.length AS length, unnest(r.coords), substr(text, r.start + 1, r.length) AS word,
       line_no, lineID
FROM region LEFT JOIN $ocr_line_spans l
    ON l.id = region.id AND l.start <= r.start AND r.start < l.start + l.length
