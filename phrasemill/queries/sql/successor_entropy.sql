SELECT corpus, decade, w1 AS word,
       count(*) AS successors,
       sum(c12)::BIGINT AS total,
       sum(-share * log2(share)) + 0 AS entropy,
       first(w2 ORDER BY c12 DESC, w2) AS top_successor
FROM (
    SELECT *, c12 / sum(c12) OVER (PARTITION BY corpus, decade, w1) AS share
    FROM pair_sums
    WHERE c12 > 0
)
GROUP BY ALL
