WITH marked AS (
    SELECT *, count(*) FILTER (len(wits) > 0) OVER document AS run,
           lag(wits[1].id) OVER document AS previous, lead(wits[1].id) OVER document AS upcoming
    FROM $alignment_lines
    WINDOW document AS (PARTITION BY id ORDER BY line_no)
)
SELECT id, min("begin") AS "begin", count(*)::INT AS n_lines,
       string_agg(text, '' ORDER BY line_no) AS text,
       first(previous ORDER BY line_no) AS before_src, last(upcoming ORDER BY line_no) AS after_src
FROM marked
WHERE coalesce(len(wits), 0) = 0
GROUP BY id, run
