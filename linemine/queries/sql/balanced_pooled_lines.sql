SELECT regexp_replace(img, '/[^/]*$', '') AS book,
       (row_number() OVER (PARTITION BY book ORDER BY matchRate DESC, img DESC, lineID DESC))::INT
           AS place,
       img, lineID, id, matchRate, srcText
FROM $best_label_per_line
QUALIFY place <= 25
