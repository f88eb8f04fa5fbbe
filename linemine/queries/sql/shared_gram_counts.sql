WITH rare AS (
    SELECT * FROM (SELECT DISTINCT ref, id, n, gram FROM $grams_of_all_lengths)
    QUALIFY count(*) OVER (PARTITION BY gram) <= 100
)
SELECT e.n, e.id AS src, o.id, count(*) AS shared
FROM rare e JOIN rare o ON e.gram = o.gram AND e.ref = 1 AND o.ref = 0
GROUP BY ALL
