SELECT id, line_no::INT AS line_no, span.start AS start, span.length AS length,
       span.id AS lineID, substr(text, span.start + 1, span.length) AS line
FROM (SELECT id, text, unnest(lineIDs) AS span, generate_subscripts(lineIDs, 1) AS line_no
      FROM ocr_docs)
