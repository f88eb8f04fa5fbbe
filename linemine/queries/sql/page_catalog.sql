SELECT path AS img, generation, regexp_replace(path, '/[^/]*$', '') AS book,
       generation || '/' || regexp_replace(path, '\.[A-Za-z]+$', '.xml') AS alto_path
FROM (SELECT path, unnest($GENERATIONS) AS generation FROM page_images)
WHERE regexp_matches(path, '\.([pP][nN][gG]|[jJ][pP][gG]|[tT][iI][fF][fF])$')
