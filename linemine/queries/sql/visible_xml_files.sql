SELECT * FROM alto_files
WHERE ends_with(path, '.xml') AND NOT regexp_matches(path, '(^|/)[._][^/]*$')
