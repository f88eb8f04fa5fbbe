WITH witness AS (
    SELECT id, "begin", wits[1] AS head, unnest(wits) AS w, generate_subscripts(wits, 1) AS best_no
    FROM $alignment_lines
)
SELECT id, "begin", head.id AS first_src, w.id AS best_src, best_no::INT AS best_no,
       coalesce(w.matches, 0) - coalesce(head.matches, 0) AS gain,
       translate(replace(w.alg, '-', ''), chr(8208) || chr(10), '- ') AS best_label
FROM witness
QUALIFY row_number() OVER (PARTITION BY id, "begin" ORDER BY gain DESC, best_no) = 1 AND best_no > 1
