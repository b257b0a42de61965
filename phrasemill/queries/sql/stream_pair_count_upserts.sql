SELECT corpus, decade, w1, w2, sum(match_count)::BIGINT AS c12, max(delivery) AS last_delivery
FROM new_free_pairs
GROUP BY ALL
