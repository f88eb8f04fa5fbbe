WITH tested AS (
    SELECT split_part(id, '/', 1) AS generation,
           [(test IS NOT TRUE)::INT FOR test IN
            [matchRate > 0.5, leadGap = 0, tailGap = 0, maxGap < 4, length = dstLength]] AS fails
    FROM scored_lines
)
SELECT generation, count(*) AS lines, count(*) FILTER (list_sum(fails) = 0) AS kept,
       sum(fails[1])::BIGINT AS fail_rate, sum(fails[2])::BIGINT AS fail_lead,
       sum(fails[3])::BIGINT AS fail_tail, sum(fails[4])::BIGINT AS fail_gap,
       sum(fails[5])::BIGINT AS fail_length, count(*) FILTER (list_sum(fails) = 1) AS fail_one
FROM tested
GROUP BY generation
