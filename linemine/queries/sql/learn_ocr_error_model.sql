WITH seen AS (
    SELECT src_char, dst_char, count(*) AS n FROM $alignment_columns
    WHERE matchRate > 0.5 AND "begin" % 5 <> 4
    GROUP BY ALL
), alphabet AS (
    SELECT list_distinct(list(src_char) || list(dst_char)) AS letters FROM seen
), smoothed AS (
    SELECT src_char, dst_char, coalesce(n, 0) + 1 AS n
    FROM (SELECT src_char, unnest(letters) AS dst_char
          FROM (SELECT unnest(letters) AS src_char, letters FROM alphabet))
    LEFT JOIN seen USING (src_char, dst_char)
)
SELECT src_char, dst_char, n / sum(n) OVER (PARTITION BY src_char) AS prob FROM smoothed
