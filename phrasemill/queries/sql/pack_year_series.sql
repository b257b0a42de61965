SELECT corpus, w1, w2,
       list(year ORDER BY year) AS years,
       list(matches ORDER BY year) AS counts,
       sum(matches)::BIGINT AS total
FROM (SELECT corpus, w1, w2, year, sum(match_count)::BIGINT AS matches FROM pairs GROUP BY ALL)
GROUP BY ALL
