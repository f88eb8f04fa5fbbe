SELECT book, (row_number() OVER (PARTITION BY book ORDER BY lines DESC, src))::INT AS place,
       src, lines, lines / sum(lines) OVER (PARTITION BY book) AS share
FROM $lines_per_book_and_edition
QUALIFY place <= 3
