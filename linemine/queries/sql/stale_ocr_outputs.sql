SELECT f.path, if(count(i.path) = 0, 'orphan', 'outdated') AS reason,
       make_timestamp(epoch_us(f.modificationTime)) AS ocr_time,
       make_timestamp(epoch_us(max(i.modificationTime))) AS image_time
FROM $visible_xml_files f
LEFT JOIN (SELECT * FROM page_images WHERE path IN (SELECT img FROM $page_catalog)) i
    ON regexp_replace(i.path, '\.[A-Za-z]+$', '.xml') = f.path[instr(f.path, '/') + 1:]
WHERE contains(f.path, '/')
GROUP BY f.path, f.modificationTime
HAVING image_time IS NULL OR image_time > ocr_time
