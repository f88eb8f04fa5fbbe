WITH page AS (
    SELECT id, unnest(pages) AS p, generate_subscripts(pages, 1) AS page_no
    FROM alignments WHERE pages[1].regions IS NOT NULL
), region AS (
    SELECT id, page_no, unnest(p.regions) AS r FROM page
), usable AS (
    SELECT id, "begin", "begin" + length(text) AS stop,
           length(trim(replace(wits[1].alg2, '-', ''), $WHITE_SPACE))::INT AS dstLength
    FROM $alignment_lines
    WHERE length(wits[1].alg) = length(wits[1].alg2) AND dstLength >= 5
), paged AS (
    SELECT usable.*, min(page_no) AS page_no
    FROM usable JOIN region ON usable.id = region.id AND r.start >= "begin"
    GROUP BY ALL
), boxed AS (
    SELECT paged.*, min(r.coords.x) AS x, min(r.coords.y) AS y,
           max(r.coords.x + r.coords.w) - min(r.coords.x) AS w,
           max(r.coords.y + r.coords.h) - min(r.coords.y) AS h
    FROM paged LEFT JOIN region ON paged.id = region.id AND paged.page_no = region.page_no
        AND r.start >= "begin" AND r.start < stop AND r.start + r.length <= stop
    GROUP BY ALL
)
SELECT boxed.id, nlines, "begin", dstLength, p.id AS img, p.width AS width, p.height AS height,
       x, y, w, h, s.id AS lineID
FROM boxed
JOIN page USING (id, page_no)
JOIN (SELECT id, len(lines)::INT AS nlines FROM alignments) USING (id)
LEFT JOIN (SELECT id AS owner, unnest(lineIDs) AS s FROM alignments)
    ON owner = boxed.id AND s.start <= "begin" AND "begin" < s.start + s.length
