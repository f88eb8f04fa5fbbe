WITH expected AS (
    SELECT path AS img, generation, generation || '/' || path[:-5] || '.xml' AS alto_path
    FROM (SELECT path, unnest($GENERATIONS) AS generation FROM page_images)
    WHERE ends_with(path, '.png')
)
SELECT expected.*, if(path IS NULL, 'missing', 'empty') AS reason
FROM expected LEFT JOIN alto_files ON path = alto_path
WHERE path IS NULL OR octet_length(content) = 0
