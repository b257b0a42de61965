WITH margins AS (
    SELECT *,
           sum(c12) OVER (PARTITION BY corpus, decade, w1) AS c1,
           sum(c12) OVER (PARTITION BY corpus, decade, w2) AS c2,
           sum(c12) OVER (PARTITION BY corpus, decade) AS n
    FROM pair_sums
    WHERE c12 > 0
)
SELECT corpus, decade, $decade_rank AS rank, w1, w2, c12, llr
FROM (SELECT *, $llr AS llr FROM margins WHERE w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop))
QUALIFY rank <= 100
