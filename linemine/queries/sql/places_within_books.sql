SELECT *, min(place) OVER (PARTITION BY id, lineID) AS best_place
FROM (
    SELECT *, regexp_replace(id, '/[^/]*$', '') AS book, row_number() OVER (
        PARTITION BY book ORDER BY matchRate DESC, id DESC, lineID DESC NULLS LAST) AS place
    FROM scored_lines WHERE $GOOD)
WHERE lineID IS NOT NULL
