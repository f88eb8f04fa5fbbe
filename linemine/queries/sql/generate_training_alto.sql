WITH box AS (
    SELECT split_part(id, '/', 1) || '/' || img || '.xml' AS path, img, width, height,
           "begin", x, y, w, h, trim(arg_max(srcText, (matchRate, srcText)), $WHITE_SPACE) AS content
    FROM scored_lines WHERE $GOOD AND $COMPLETE
    GROUP BY ALL
)
SELECT path, $SEQ AS seq, '/data/' || img AS fileName, width, height, x, y, w, h,
       concat_ws(' ', x, y, x, y + h, x + w, y + h, x + w, y) AS points,
       concat_ws(' ', x, y + h, x + w, y + h) AS baseline, content
FROM (SELECT * FROM box QUALIFY $WRITABLE)
WHERE content <> ''
