WITH sides AS (
    SELECT corpus, w1 AS word, w2 AS other, match_count FROM pairs
    UNION ALL
    SELECT corpus, w2, w1, match_count FROM pairs WHERE w1 <> w2
),
judged AS (SELECT *, other = word OR other NOT IN (FROM stop) AS sole FROM sides),
entries AS (SELECT unnest((SELECT list(DISTINCT corpus) FROM pairs)) AS corpus, word FROM stop)
SELECT corpus, word,
       count(match_count) AS removed_rows,
       coalesce(sum(match_count), 0)::BIGINT AS removed_matches,
       count(*) FILTER (sole) AS sole_rows
FROM entries LEFT JOIN judged USING (corpus, word)
GROUP BY ALL
