WITH posting AS (
    SELECT *, count(*) OVER (PARTITION BY gram) AS docs
    FROM (SELECT DISTINCT ref, id, gram FROM $corpus_grams)
), common AS (
    SELECT page.id, edition.id AS src, gram, page.docs
    FROM posting AS page JOIN posting AS edition USING (gram)
    WHERE page.ref = 0 AND edition.ref = 1
), grams AS (
    SELECT id, count(DISTINCT gram) AS shared, count(DISTINCT gram) FILTER (docs > 100) AS ignored
    FROM common GROUP BY id
), limits AS (
    SELECT id, count(*) FILTER (fifth <= 100) AS pairs, min(fifth) AS least_limit
    FROM (SELECT id, list(docs ORDER BY docs)[5] AS fifth FROM common GROUP BY id, src)
    GROUP BY id
)
SELECT id, coalesce(shared, 0) AS shared, coalesce(ignored, 0) AS ignored,
       coalesce(pairs, 0) AS pairs, least_limit, coalesce(least_limit > 100, false) AS lost
FROM ocr_docs LEFT JOIN grams USING (id) LEFT JOIN limits USING (id)
