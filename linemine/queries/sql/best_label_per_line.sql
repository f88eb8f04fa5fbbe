SELECT img, lineID, id, matchRate, srcText, count(*) OVER (PARTITION BY img, lineID) AS candidates
FROM scored_lines
WHERE $GOOD AND img IS NOT NULL AND lineID IS NOT NULL AND srcText IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY img, lineID ORDER BY matchRate DESC, id DESC, srcText DESC) = 1
