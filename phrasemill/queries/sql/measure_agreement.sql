WITH measured AS (
    SELECT corpus, decade, w1, w2, round(-llr, 6) AS base,
           unnest(['count', 'dice', 'pmi']) AS measure,
           unnest([
               c12::DOUBLE,
               2 * c12::DOUBLE / (c1::DOUBLE + c2),
               round(log2(c12::DOUBLE * n / (c1::DOUBLE * c2)), 6)
           ]) AS value
    FROM scores
    WHERE attracted
),
ranked AS (
    SELECT corpus, decade, measure,
           (rank() OVER (own ORDER BY base) + count(*) OVER (own ORDER BY base)) / 2 AS base_rank,
           (rank() OVER (own ORDER BY value) + count(*) OVER (own ORDER BY value)) / 2 AS own_rank,
           row_number() OVER (own ORDER BY base DESC, w1, w2) AS base_place,
           row_number() OVER (own ORDER BY value DESC, w1, w2) AS own_place
    FROM measured
    WINDOW own AS (PARTITION BY corpus, decade, measure)
)
SELECT corpus, decade, measure,
       count(*) AS pairs,
       if(min(base_rank) < max(base_rank) AND min(own_rank) < max(own_rank),
          corr(base_rank, own_rank), NULL) AS spearman,
       (count(*) FILTER (base_place <= 100 AND own_place <= 100))::INT AS shared_top
FROM ranked
GROUP BY ALL
