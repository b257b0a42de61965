WITH stored (kind, corpus, w1, w2, year, old_count) AS (
    SELECT 'unigram', corpus, word, '', year, sum(match_count) FROM words GROUP BY ALL
    UNION ALL
    SELECT 'bigram', corpus, w1, w2, year, sum(match_count) FROM pairs GROUP BY ALL
),
arrived (kind, corpus, w1, w2, year, new_count) AS (
    SELECT 'unigram', corpus, word, '', year, sum(match_count) FROM new_words GROUP BY ALL
    UNION ALL
    SELECT 'bigram', corpus, w1, w2, year, sum(match_count) FROM new_pairs GROUP BY ALL
)
SELECT kind, corpus, w1, w2, year,
       coalesce(new_count, old_count)::BIGINT AS match_count,
       CASE WHEN old_count IS NULL THEN 'inserted'
            WHEN new_count IS NULL THEN 'kept'
            WHEN new_count = old_count THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM stored FULL JOIN arrived USING (kind, corpus, w1, w2, year)
