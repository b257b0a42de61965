WITH frequent AS (
    SELECT corpus, w1, w2, sum(matches) AS c2
    FROM free_years JOIN covered_years USING (corpus, year)
    GROUP BY ALL
    HAVING c2 >= 50
),
splits AS (
    SELECT corpus, w1, w2, year, c2,
           sum(coalesce(matches, 0)) OVER before AS c12,
           sum(n) OVER before AS c1,
           sum(n) OVER (PARTITION BY corpus, w1, w2) AS n
    FROM frequent
    JOIN covered_years USING (corpus)
    LEFT JOIN free_years USING (corpus, w1, w2, year)
    WINDOW before AS (
        PARTITION BY corpus, w1, w2 ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT corpus, w1, w2, year AS change_year, llr,
       c12 / c1 AS rate_before, (c2 - c12) / (n - c1) AS rate_after
FROM (SELECT *, $llr AS llr FROM splits WHERE c1 IS NOT NULL)
WHERE NOT isnan(llr)
QUALIFY row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY round(llr, 6), year) = 1
