SELECT kind, corpus,
       ngram || chr(9) || year || chr(9) || match_count
           || coalesce(chr(9) || page_count || coalesce(chr(9) || volume_count, ''), '') AS value
FROM (
    SELECT 'unigram' AS kind, word AS ngram, * FROM words
    UNION ALL BY NAME
    SELECT 'bigram' AS kind, w1 || ' ' || w2 AS ngram, * FROM pairs
    WHERE NOT contains(w1 || w2, ' ') AND w2 <> ''
)
WHERE NOT regexp_matches(ngram, '[\t\r\n]')
