WITH steady AS (
    SELECT corpus, w1, w2, count(*)::INT AS active_years
    FROM free_years JOIN covered_years USING (corpus, year)
    WHERE matches > 0
    GROUP BY ALL
    HAVING active_years >= 10
),
series AS (
    SELECT corpus, w1, w2, active_years, list(greatest(matches, 0) / n ORDER BY year) AS rates
    FROM steady JOIN covered_years USING (corpus) LEFT JOIN free_years USING (corpus, w1, w2, year)
    GROUP BY ALL
),
sums AS (
    SELECT *, list_sum([
        list_sum([sign(later - earlier) FOR earlier IN rates[:i]]) FOR later, i IN rates
    ])::BIGINT AS s
    FROM series
)
SELECT corpus, w1, w2, active_years, s, s / (len(rates) * (len(rates) - 1) / 2) AS tau FROM sums
