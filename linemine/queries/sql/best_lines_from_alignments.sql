SELECT regexp_replace(id, '/[^/]*$', '') AS book, id, "begin", lineID, srcText, matchRate
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY regexp_replace(id, '/[^/]*$', '')
        ORDER BY matchRate DESC, id DESC, lineID DESC NULLS LAST) AS place
    FROM $score_aligned_lines WHERE $GOOD)
WHERE lineID IS NOT NULL
QUALIFY min(place) OVER (PARTITION BY id, lineID) <= 10
