SELECT grid.n, m, count(id) AS pairs, count(DISTINCT id) AS docs, count(DISTINCT src) AS witnesses
FROM (SELECT n, unnest([3, 5, 10]) AS m FROM (SELECT unnest([5, 7, 10]) AS n)) grid
LEFT JOIN $shared_gram_counts counts ON counts.n = grid.n AND shared >= m
GROUP BY ALL
