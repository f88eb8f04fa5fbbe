WITH witness AS (
    SELECT id, "begin", text, unnest(wits) AS w, generate_subscripts(wits, 1)::INT AS wit_no
    FROM $alignment_lines
), compared AS (
    SELECT witness.*, e.text AS edition, chr(8208) || chr(10) AS special,
           [[w.alg[i], w.alg2[i]] FOR i IN range(1, length(w.alg) + 1)] AS cells
    FROM witness LEFT JOIN editions e ON e.id = w.id
)
SELECT id, "begin", wit_no, w.id AS src, CASE
    WHEN w.id IS NULL OR w.matches IS NULL OR w.alg IS NULL OR w.alg2 IS NULL THEN 'null_field'
    WHEN length(w.alg) <> length(w.alg2) THEN 'unequal_length'
    WHEN list_contains(cells, ['-', '-']) THEN 'double_gap'
    WHEN w.matches <> len([c FOR c IN cells IF c[1] = c[2] OR trim(c[1] || c[2], $WHITE_SPACE) = ''])
        THEN 'wrong_matches'
    WHEN edition IS NULL THEN 'unknown_edition'
    WHEN NOT contains(replace(replace(edition, chr(8208), '-'), chr(10), ' '),
                      translate(replace(w.alg, '-', ''), special, '- ')) THEN 'not_in_edition'
    WHEN translate(replace(w.alg2, '-', ''), special, '- ') <> translate(text, special, '- ')
        THEN 'partial_line' END AS problem
FROM compared
WHERE problem IS NOT NULL
