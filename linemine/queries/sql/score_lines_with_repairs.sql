WITH cased AS (
    SELECT *, array_to_string([
        if(i < length(srcOrig) AND lower(srcOrig[i]) = lower(dstAlg[i])
           AND srcOrig[i + 1] = dstAlg[i + 1] AND (i = 1 OR srcOrig[i - 1] = dstAlg[i - 1]),
           dstAlg[i], srcOrig[i])
        FOR i IN range(1, length(srcOrig) + 1)], '') AS recased
    FROM $score_aligned_lines WHERE dstLength >= 10
), repaired AS (
    SELECT *, array_to_string([
        if(i < length(recased) AND recased[i] = 's' AND dstAlg[i] IN ('ſ', 'f'), 'ſ', recased[i])
        FOR i IN range(1, length(recased) + 1)], '') AS fixed
    FROM cased
)
SELECT id, ref, shelfmark, "begin", srcOrig, fixed AS srcAlg, dstAlg,
       translate(replace(fixed, '-', ''), chr(8208) || chr(10), '- ') AS srcText, matchRate
FROM repaired JOIN alignments USING (id)
