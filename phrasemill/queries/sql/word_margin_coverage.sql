SELECT corpus, decade, word, c AS word_count,
       coalesce(leading_sum, 0)::BIGINT AS as_first,
       coalesce(trailing_sum, 0)::BIGINT AS as_second,
       if(c > 0, greatest(as_first, as_second) / c, NULL) AS coverage
FROM word_sums
FULL JOIN (SELECT corpus, decade, w1 AS word, sum(c12) AS leading_sum FROM pair_sums GROUP BY ALL)
    USING (corpus, decade, word)
FULL JOIN (SELECT corpus, decade, w2 AS word, sum(c12) AS trailing_sum FROM pair_sums GROUP BY ALL)
    USING (corpus, decade, word)
