WITH baselines AS (
    SELECT corpus, now.year, now.n, before.year AS baseline_year, before.n AS baseline_n
    FROM covered_years now JOIN covered_years before USING (corpus)
    WHERE now.year::BIGINT - before.year BETWEEN 1 AND 10
)
SELECT corpus, w1, w2, year, matches,
       greatest(sum(earlier_matches), 0)::BIGINT AS baseline_matches,
       (matches / n) / ((baseline_matches + 1) / sum(baseline_n)) AS ratio
FROM free_years
JOIN baselines USING (corpus, year)
LEFT JOIN free_years earlier (corpus, w1, w2, baseline_year, earlier_matches)
    USING (corpus, w1, w2, baseline_year)
WHERE matches >= 10
GROUP BY corpus, w1, w2, year, matches, n
HAVING count(*) >= 5 AND matches * sum(baseline_n) >= 5 * (baseline_matches::HUGEINT + 1) * n
