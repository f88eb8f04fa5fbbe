WITH box AS (
    SELECT split_part(id, '/', 1) || '/' || img || '.xml' AS path, img, width, height,
           "begin", x, y, w, h, trim(arg_max(srcText, (matchRate, srcText)), $WHITE_SPACE) AS content
    FROM $score_aligned_lines JOIN alignments USING (id)
    WHERE matchRate > 0.5 AND maxGap < 4 AND ref = 0 AND shelfmark IS NOT NULL
      AND len(lineIDs) >= 10 AND $COMPLETE
    GROUP BY ALL
)
SELECT path, $SEQ AS seq, x, y, w, h, content
FROM (SELECT * FROM box QUALIFY $WRITABLE)
WHERE content <> ''
