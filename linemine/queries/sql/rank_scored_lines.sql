SELECT row_number() OVER (ORDER BY matchRate DESC NULLS LAST, id, "begin") AS position,
       id, "begin", matchRate
FROM scored_lines
