SELECT *, n / sum(n) OVER (PARTITION BY generation, src_char) AS share
FROM (SELECT split_part(id, '/', 1) AS generation, src_char, dst_char, count(*) AS n
      FROM $alignment_columns WHERE good GROUP BY ALL)
QUALIFY src_char <> dst_char
