WITH earlier AS (
    SELECT img || '.xml' AS path, img, width, height, "begin", x, y, w, h,
           trim(arg_max(srcText, (matchRate, srcText)), $WHITE_SPACE) AS content
    FROM scored_lines WHERE $GOOD AND $COMPLETE AND NOT starts_with(id, 'gen2-print/')
    GROUP BY ALL
), page AS (
    SELECT state, path, width, height,
           coalesce(list((x, y, w, h, content) ORDER BY "begin", x, y, w, h) FILTER (content <> ''),
                    []) AS lines
    FROM (SELECT *, 'before' AS state FROM earlier QUALIFY $WRITABLE
          UNION ALL BY NAME
          SELECT *, 'after' AS state FROM $pooled_labels)
    GROUP BY ALL
)
SELECT path,
       CASE WHEN a.state IS NULL THEN 'added'
            WHEN b.state IS NULL THEN 'removed'
            WHEN a.width = b.width AND a.height = b.height AND a.lines = b.lines THEN 'unchanged'
            ELSE 'changed' END AS action,
       len(a.lines)::INT AS old_lines, len(b.lines)::INT AS new_lines
FROM (SELECT * FROM page WHERE state = 'before') a
FULL JOIN (SELECT * FROM page WHERE state = 'after') b USING (path)
