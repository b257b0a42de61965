WITH uses AS (
    SELECT corpus, word, c AS word_count, 0 AS pairs, 0 AS pair_matches FROM all_time_words
    UNION ALL
    SELECT corpus, unnest(list_distinct([w1, w2])), 0, 1, c12
    FROM (SELECT corpus, w1, w2, sum(match_count) AS c12 FROM pairs GROUP BY ALL)
)
SELECT corpus, word AS mark,
       sum(word_count)::BIGINT AS word_count,
       sum(pairs)::BIGINT AS pairs,
       sum(pair_matches)::BIGINT AS pair_matches,
       word IN (FROM stop) AS listed
FROM uses
WHERE regexp_full_match(word, '[\pP\pS]')
GROUP BY corpus, word
