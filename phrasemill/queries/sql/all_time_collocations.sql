SELECT corpus,
       row_number() OVER (PARTITION BY corpus ORDER BY $strength)::INT AS rank,
       w1, w2, c12, llr, decades
FROM all_time_scores
JOIN (SELECT corpus, w1, w2, count_if(c12 > 0)::INT AS decades FROM free_sums GROUP BY ALL)
    USING (corpus, w1, w2)
QUALIFY rank <= 100
