WITH edition AS (
    SELECT id, replace(coalesce(text, ''), chr(10), ' ') AS text FROM editions
), sought AS (
    SELECT DISTINCT src, regexp_replace(trim(srcText, $WHITE_SPACE), '-$', '') AS needle
    FROM scored_lines WHERE $GOOD
), place AS (
    SELECT id, length(text) AS chars, needle, nullif(instr(text, needle), 0) AS start
    FROM edition LEFT JOIN sought ON src = id AND needle <> ''
)
SELECT id, chars, count(needle) AS labels, count(start) AS found,
       list_unique(flatten(list(range(start, start + length(needle)))))::BIGINT AS covered
FROM place
GROUP BY ALL
