SELECT corpus, decade, w1, w2, sum(match_count)::BIGINT AS c12, count(DISTINCT year)::INT AS years
FROM free_pairs
GROUP BY ALL
