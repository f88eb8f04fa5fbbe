WITH document AS (
    SELECT id, coalesce(array_to_string(string_split(id, '/')[2:-2], '/'), '') AS book,
           list_position($GENERATIONS, split_part(id, '/', 1)) AS turn,
           coalesce(max(nlines), 0) AS nlines, count(DISTINCT "begin") AS aligned,
           count(DISTINCT "begin") FILTER ($GOOD) AS good
    FROM scored_lines WHERE turn > 0
    GROUP BY ALL
), total AS (
    SELECT book, turn, count(*) AS docs, sum(nlines)::BIGINT AS ocr_lines,
           sum(aligned)::BIGINT AS aligned, sum(good)::BIGINT AS good
    FROM document GROUP BY ALL
)
SELECT t.book, $GENERATIONS[t.turn] AS generation, t.docs, t.ocr_lines, t.aligned, t.good,
       t.good / nullif(t.ocr_lines, 0) AS good_share, t.good - earlier.good AS gain
FROM total t LEFT JOIN total earlier ON earlier.book = t.book AND earlier.turn = t.turn - 1
