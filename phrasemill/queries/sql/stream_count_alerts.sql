SELECT corpus, year, word, pair_sum, coalesce(c, 0) AS word_count
FROM (
    SELECT corpus, year, w1 AS word, sum(match_count)::BIGINT AS pair_sum
    FROM new_pairs
    GROUP BY ALL
)
LEFT JOIN (SELECT corpus, year, word, sum(match_count)::BIGINT AS c FROM new_words GROUP BY ALL)
    USING (corpus, year, word)
WHERE pair_sum > word_count
