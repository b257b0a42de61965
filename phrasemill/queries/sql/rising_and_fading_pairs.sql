WITH steps AS (
    SELECT corpus, now.decade, now.n, before.n AS m
    FROM totals now JOIN totals before USING (corpus)
    WHERE now.decade = before.decade::BIGINT + 10 AND now.n > 0 AND before.n > 0
),
earlier AS (SELECT corpus, decade::BIGINT + 10 AS decade, w1, w2, c12 AS c_before FROM free_sums),
moved AS (
    SELECT corpus, decade::INT AS decade, w1, w2,
           greatest(c_before, 0) AS count_before,
           greatest(c12, 0) AS count_now,
           ((count_now + 1) / n) / ((count_before + 1) / m) AS growth,
           sign((count_now + 1)::HUGEINT * m - (count_before + 1)::HUGEINT * n) AS trend,
           ((count_now + 1)::HUGEINT << 63) // (count_before + 1) AS scaled_ratio
    FROM (FROM free_sums FULL JOIN earlier USING (corpus, decade, w1, w2))
    JOIN steps USING (corpus, decade)
)
SELECT corpus, decade,
       if(trend > 0, 'rising', 'fading') AS direction,
       row_number() OVER (
           PARTITION BY corpus, decade, trend ORDER BY -trend * scaled_ratio, w1, w2
       )::INT AS rank,
       w1, w2, count_before, count_now, growth
FROM moved
WHERE trend <> 0 AND count_before::HUGEINT + count_now >= 20
QUALIFY rank <= 100
