WITH items AS (
    SELECT corpus, 'unigram' AS kind, decade, [word] AS item FROM word_sums WHERE c > 0
    UNION ALL
    SELECT corpus, 'bigram', decade, [w1, w2] FROM pair_sums WHERE c12 > 0
),
spans AS (
    SELECT corpus, kind, item, min(decade) AS born, max(decade) AS gone FROM items GROUP BY ALL
)
SELECT corpus, kind, decade,
       count(*) AS present,
       count(*) FILTER (decade = born) AS first_seen,
       count(*) FILTER (decade = gone) AS last_seen,
       (sum(first_seen) OVER (PARTITION BY corpus, kind ORDER BY decade))::BIGINT AS seen_so_far
FROM items JOIN spans USING (corpus, kind, item)
GROUP BY corpus, kind, decade
