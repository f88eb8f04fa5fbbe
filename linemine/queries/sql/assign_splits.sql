SELECT DISTINCT img, lineID,
       if(('0x' || md5(concat_ws(chr(10), 0, img, lineID))[:8])::BIGINT < 0.9 * 2 ** 32,
          'train', 'validation') AS split
FROM scored_lines
WHERE $GOOD AND img IS NOT NULL AND lineID IS NOT NULL AND srcText IS NOT NULL
