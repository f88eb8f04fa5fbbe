SELECT id, "begin", matchRate, good,
       if(contains($WHITE_SPACE, s), ' ', s) AS src_char,
       if(contains($WHITE_SPACE, d), ' ', d) AS dst_char
FROM (SELECT id, "begin", matchRate, $GOOD AS good,
             unnest(string_split(srcAlg, '')) AS s, unnest(string_split(dstAlg, '')) AS d
      FROM scored_lines WHERE length(srcAlg) = length(dstAlg) AND srcAlg <> '')
