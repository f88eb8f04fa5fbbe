SELECT id, line_no, l.begin AS "begin", l.text AS text, l.wits AS wits
FROM (SELECT id, unnest(lines) AS l, generate_subscripts(lines, 1) AS line_no FROM alignments)
