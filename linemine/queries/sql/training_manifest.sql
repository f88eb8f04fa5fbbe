SELECT path, count(*)::INT AS n_lines, (count(*) FILTER (content <> ''))::INT AS n_written,
       (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM $pooled_labels
GROUP BY path
