WITH calendar AS (
    SELECT a.corpus, a.year, a.n, sum(b.n) AS nearby_n
    FROM covered_years a JOIN covered_years b USING (corpus)
    WHERE abs(a.year::BIGINT - b.year) <= 3
    GROUP BY ALL
),
used AS (SELECT * FROM free_years JOIN calendar USING (corpus, year))
SELECT corpus, w1, w2, a.year, a.matches,
       1e6 * a.matches / a.n AS per_million,
       1e6 * sum(b.matches) / a.nearby_n AS smoothed
FROM used a JOIN used b USING (corpus, w1, w2)
WHERE abs(a.year::BIGINT - b.year) <= 3
GROUP BY corpus, w1, w2, a.year, a.matches, a.n, a.nearby_n
