SELECT rate_pct, gap_limit, count(id) AS kept, count(DISTINCT img) AS images,
       count(DISTINCT (img, lineID)) FILTER (img IS NOT NULL AND lineID IS NOT NULL) AS distinct_lines
FROM (SELECT *, unnest([2, 4, 6]) AS gap_limit FROM (SELECT unnest([50, 60, 70, 80, 90]) AS rate_pct))
LEFT JOIN scored_lines ON matchRate > rate_pct / 100 AND maxGap < gap_limit
    AND leadGap = 0 AND tailGap = 0 AND length = dstLength
GROUP BY ALL
