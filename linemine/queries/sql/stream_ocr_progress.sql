SELECT split_part(path, '/', 1) AS generation,
       make_timestamp(epoch_us(modificationTime))::DATE AS day, count(*) AS files,
       count(*) FILTER (octet_length(content) = 0) AS empty_files,
       sum(octet_length(content))::BIGINT AS bytes
FROM $visible_xml_files
GROUP BY ALL
