SELECT corpus, decade, word, c AS word_count,
       count(*) AS lost_pairs, sum(c12)::BIGINT AS lost_matches
FROM (SELECT *, unnest(list_distinct([w1, w2])) AS word FROM free_sums)
LEFT JOIN word_sums USING (corpus, decade, word)
WHERE c IS NULL OR c <= 0
GROUP BY ALL
