SELECT corpus, label,
       row_number() OVER (
           PARTITION BY corpus, label ORDER BY decades DESC, best_rank, w1, w2
       )::INT AS rank,
       w1, w2, decades, best_rank
FROM (
    SELECT corpus, w1, w2, count(*)::INT AS decades, min(rank) AS best_rank FROM report GROUP BY ALL
)
JOIN pair_labels USING (corpus, w1, w2)
WHERE label IS NOT NULL
QUALIFY rank <= 10
