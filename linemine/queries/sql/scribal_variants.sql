WITH used AS (
    SELECT DISTINCT img, lineID, src, split_part(id, '/', 1) AS generation, srcAlg, dstAlg,
        coalesce($GOOD, false) AS good,
        [0] || list_filter(range(1, length(srcAlg) + 1),
            lambda n: contains($WHITE_SPACE, srcAlg[n]) AND contains($WHITE_SPACE, dstAlg[n]))
            || [length(srcAlg) + 1] AS cuts
    FROM scored_lines
    WHERE matchRate > 0.5 AND img || lineID || src IS NOT NULL AND length(srcAlg) = length(dstAlg)
), words AS (
    SELECT img, lineID, src, generation, good,
        count(DISTINCT generation) OVER (PARTITION BY img, lineID, src) AS heard,
        trim(replace(replace(srcAlg[cuts[n] + 1:cuts[n + 1] - 1], '-', ''), chr(8208), '-'), $WHITE_SPACE) AS lemma,
        trim(replace(replace(dstAlg[cuts[n] + 1:cuts[n + 1] - 1], '-', ''), chr(8208), '-'), $WHITE_SPACE) AS reading
    FROM (SELECT *, unnest(range(1, len(cuts))) AS n FROM used)
), agreed AS (
    SELECT img, lineID, src, lemma, reading, count(DISTINCT generation)::INT AS generations, bool_or(good) AS good
    FROM words WHERE lemma <> reading
    GROUP BY img, lineID, src, lemma, reading HAVING generations = max(heard) AND generations >= 2
)
SELECT *, count(DISTINCT regexp_replace(img, '/[^/]*$', '')) OVER (PARTITION BY src, lemma, reading) AS books
FROM agreed
