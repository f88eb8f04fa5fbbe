SELECT img, width, height, "begin", x, y, w, h, arg_max(srcText, (matchRate, srcText)) AS srcText,
       max(matchRate) AS matchRate, count(*) AS candidates
FROM scored_lines
WHERE $GOOD AND $COMPLETE
GROUP BY ALL
