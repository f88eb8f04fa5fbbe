SELECT img, lineID,
       max(matchRate) FILTER (turn = 0) AS rate0, max(matchRate) FILTER (turn = 1) AS rate1,
       max(matchRate) FILTER (turn = 2) AS rate2,
       min(turn) FILTER ($GOOD) AS first_good, max(turn) FILTER ($GOOD) AS last_good,
       CASE WHEN first_good IS NULL THEN 'never' WHEN last_good < 2 THEN 'lost'
            WHEN first_good = 0 THEN 'held' ELSE 'won' END AS outcome
FROM (SELECT *, list_position($GENERATIONS, split_part(id, '/', 1)) - 1 AS turn FROM scored_lines)
WHERE turn >= 0 AND contains(id, '/') AND img IS NOT NULL AND lineID IS NOT NULL
GROUP BY img, lineID
