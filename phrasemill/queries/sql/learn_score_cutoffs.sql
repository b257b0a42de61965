WITH measured AS (
    SELECT corpus, label,
           unnest(['llr', 'pmi', 'dice', 'count']) AS measure,
           unnest([
               round(-llr, 6),
               round(log2(c12::DOUBLE * n / (c1::DOUBLE * c2)), 6),
               2 * c12::DOUBLE / (c1::DOUBLE + c2),
               c12::DOUBLE
           ]) AS value
    FROM all_time_scores JOIN pair_labels USING (corpus, w1, w2)
    WHERE attracted AND label IS NOT NULL
),
cuts AS (
    SELECT *,
           count(*) FILTER (label = 'good') OVER own AS good,
           count(*) FILTER (label = 'bad') OVER own AS bad,
           2 * count(*) FILTER (label = 'good') OVER (own ORDER BY value DESC)
               / (count(*) OVER (own ORDER BY value DESC) + good) AS f1,
           (rank() OVER (own ORDER BY value) + count(*) OVER (own ORDER BY value)) / 2 AS mean_rank
    FROM measured
    WINDOW own AS (PARTITION BY corpus, measure)
)
SELECT corpus, measure,
       first(value ORDER BY f1 DESC, value DESC) AS cutoff,
       max(f1) AS f1,
       (sum(mean_rank) FILTER (label = 'good') - good * (good + 1) / 2) / (good * bad) AS auc
FROM cuts
WHERE good > 0 AND bad > 0
GROUP BY corpus, measure, good, bad
