WITH sizes AS (SELECT corpus, decade, n AS c1, sum(n) OVER (PARTITION BY corpus) AS n FROM totals),
counts AS (SELECT *, sum(c12) OVER (PARTITION BY corpus, w1, w2) AS c2 FROM free_sums),
typical AS (
    SELECT *, $llr AS llr
    FROM counts JOIN sizes USING (corpus, decade)
    WHERE c12 > 0 AND c12 <= c2 AND c1 > 0 AND c1 < n AND $excess > 0
)
SELECT corpus, decade, $decade_rank AS rank, w1, w2, c12, llr, c2::BIGINT AS total
FROM typical
QUALIFY rank <= 100
