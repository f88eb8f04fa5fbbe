WITH sides AS (
    SELECT located.*, text AS dstText, wits[1].id AS src, wits[1].matches AS matches,
           replace(wits[1].alg, chr(10), ' ') AS flat, wits[1].alg2 AS dstAlg
    FROM $locate_aligned_lines located JOIN $alignment_lines USING (id, "begin")
), repaired AS (
    SELECT *, if(length(flat) >= 3 AND dstAlg[-2:] = chr(8208) || chr(10) AND flat[-2:] = '--'
                 AND flat[-3] <> '-' AND dstAlg[-3] <> '-', flat[:-3] || dstAlg[-2:], flat) AS srcAlg
    FROM sides
), labelled AS (
    SELECT *, translate(replace(srcAlg, '-', ''), chr(8208) || chr(10), '- ') AS srcText,
           [(srcAlg[i] = dstAlg[i])::INT FOR i IN range(1, length(srcAlg) + 1)
            IF regexp_matches(srcAlg[i] || dstAlg[i], '[\p{Nd}⁰¹²³⁴-⁹₀-₉⓪①-⑨]')] AS digits
    FROM repaired
)
SELECT id, nlines, "begin", dstText, src, matches, srcAlg, dstAlg, dstLength,
       img, width, height, x, y, w, h,
       length(trim(dstText, $WHITE_SPACE))::INT AS length, srcAlg AS srcOrig, srcText,
       matches / greatest(length(dstText), length(srcText)) AS matchRate,
       coalesce(list_max([length(run) FOR run IN regexp_extract_all(srcAlg || ' ' || dstAlg, '-+')]),
                0)::INT AS maxGap,
       list_max([length(regexp_extract(side, '^[\t-\r ]*(-+)', 1))
                 FOR side IN [srcAlg, dstAlg]])::INT AS leadGap,
       list_max([length(regexp_extract(side, '(-+)[\t-\r ]*$', 1))
                 FOR side IN [srcAlg, dstAlg]])::INT AS tailGap,
       coalesce(list_sum(digits) / len(digits), 1) AS digitMatch, lineID
FROM labelled
