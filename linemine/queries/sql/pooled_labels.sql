SELECT *, img || '.xml' AS path, trim(srcText, $WHITE_SPACE) AS content
FROM $best_label_per_box
QUALIFY $WRITABLE
