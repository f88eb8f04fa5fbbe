WITH RECURSIVE link AS (
    SELECT ['book', book] AS a, ['edition', src] AS b FROM $lines_per_book_and_edition
    WHERE lines >= 3
), step AS (
    SELECT a, b FROM link UNION ALL SELECT b, a FROM link
), reached AS (
    SELECT a AS node, a[2] AS book FROM link
    UNION
    SELECT b, book FROM reached JOIN step ON a = node
)
SELECT node[1] AS kind, node[2] AS name, family,
       count(*) FILTER (node[1] = 'book') OVER (PARTITION BY family) AS n_books,
       count(*) FILTER (node[1] = 'edition') OVER (PARTITION BY family) AS n_editions
FROM (SELECT node, min(book) AS family FROM reached GROUP BY node)
