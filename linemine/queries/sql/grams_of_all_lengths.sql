WITH corpus AS (
    SELECT 0 AS ref, id, string_split(text, '') AS characters FROM ocr_docs
    UNION ALL
    SELECT 1, id, string_split(text, '') FROM editions
), kept AS (
    SELECT ref, id, (place - 1)::INT AS pos, lower(c) AS c
    FROM (SELECT ref, id, unnest(characters) AS c, unnest(range(1, len(characters) + 1)) AS place
          FROM corpus)
    WHERE regexp_matches(c, '[\pL\pN]')
), ahead AS (
    SELECT ref, id, pos, string_agg(c, '') OVER (
        PARTITION BY ref, id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS letters
    FROM kept
)
SELECT ref, id, pos, n, letters[:n] AS gram
FROM (SELECT *, unnest([5, 7, 10]) AS n FROM ahead)
WHERE length(letters) >= n
