WITH box AS (
    SELECT *, (matchRate, srcText, "begin", x, y, w, h) AS standing FROM $best_label_per_box
), compared AS (
    SELECT a.*, b.standing AS other,
           greatest(least(a.x + a.w, b.x + b.w) - greatest(a.x, b.x), 0)::BIGINT
               * greatest(least(a.y + a.h, b.y + b.h) - greatest(a.y, b.y), 0) AS shared,
           a.standing <> b.standing AND shared > 0
               AND 3 * shared >= a.w::BIGINT * a.h + b.w::BIGINT * b.h AS is_rival
    FROM box a JOIN box b USING (img, width, height)
)
SELECT img, width, height, "begin", x, y, w, h, count(*) FILTER (is_rival) AS rivals,
       NOT bool_or(is_rival AND other > standing) AS best
FROM compared
GROUP BY ALL
