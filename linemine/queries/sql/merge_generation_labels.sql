WITH offer AS (
    SELECT img, lineID, list_position($GENERATIONS, split_part(id, '/', 1)) AS turn,
           max({matchRate: matchRate, id: id, srcText: srcText}) AS best
    FROM scored_lines
    WHERE $GOOD AND img IS NOT NULL AND lineID IS NOT NULL AND srcText IS NOT NULL AND turn > 0
    GROUP BY ALL
), merged AS (
    SELECT *, max(best) OVER (
        PARTITION BY img, lineID ORDER BY turn
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM offer
)
SELECT img, lineID, max(best).id AS id, max(best).matchRate AS matchRate,
       max(best).srcText AS srcText, $GENERATIONS[min(turn)] AS first_generation,
       (count(*) FILTER (best > held))::INT AS updates
FROM merged
GROUP BY img, lineID
