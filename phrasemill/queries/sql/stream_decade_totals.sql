SELECT corpus, decade, sum(match_count)::BIGINT AS n, count(*) AS records
FROM new_words
GROUP BY ALL
