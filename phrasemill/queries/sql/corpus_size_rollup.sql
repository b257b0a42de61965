WITH periods AS (
    SELECT *, unnest(['year', 'decade', 'all']) AS grain, unnest([year, decade, 0]) AS period
    FROM words
)
SELECT corpus, grain, period,
       sum(c)::BIGINT AS tokens,
       sum(if(word IN (FROM stop), c, 0))::BIGINT AS stop_tokens,
       count(*) FILTER (c > 0) AS words,
       count(*) FILTER (c = 1) AS words_once
FROM (SELECT corpus, grain, period, word, sum(match_count) AS c FROM periods GROUP BY ALL)
GROUP BY corpus, grain, period
