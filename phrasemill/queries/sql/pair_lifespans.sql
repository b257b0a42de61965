WITH active AS (
    SELECT *,
           sum(matches) OVER (pair ORDER BY year) AS reached,
           sum(matches) OVER pair AS whole,
           year::BIGINT - lag(year) OVER (pair ORDER BY year) - 1 AS gap
    FROM free_years
    WHERE matches > 0
    WINDOW pair AS (PARTITION BY corpus, w1, w2)
)
SELECT corpus, w1, w2,
       min(year) AS first_year, max(year) AS last_year, count(*)::INT AS active_years,
       sum(matches)::BIGINT AS total,
       first(year ORDER BY matches DESC, year) AS peak_year,
       min(year) FILTER (2 * reached >= whole) AS median_year,
       coalesce(max(gap), 0) AS longest_gap
FROM active
GROUP BY ALL
