SELECT corpus, w1, w2,
       min(decade) AS first_decade, max(decade) AS last_decade, count(*)::INT AS decades,
       sum(c12)::BIGINT AS matches, min(llr) AS best_llr
FROM (
    SELECT *,
           decade - 10 * row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY decade) AS streak
    FROM strong
)
GROUP BY corpus, w1, w2, streak
