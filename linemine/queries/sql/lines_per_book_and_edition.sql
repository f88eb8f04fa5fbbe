SELECT coalesce(array_to_string(string_split(id, '/')[2:-2], '/'), '') AS book, src,
       count(DISTINCT (id, "begin")) AS lines
FROM scored_lines
WHERE $GOOD AND src IS NOT NULL
GROUP BY ALL
