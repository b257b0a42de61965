WITH window_words AS (
    SELECT corpus, start_year, word, sum(match_count) AS c
    FROM (SELECT *, year - unnest(range(10)) AS start_year FROM words)
    GROUP BY ALL
),
window_pairs AS (
    SELECT corpus, start_year, w1, w2, sum(match_count)::BIGINT AS c12
    FROM (SELECT *, year - unnest(range(10)) AS start_year FROM free_pairs)
    GROUP BY ALL
),
window_scores AS (
    SELECT *, $llr AS llr
    FROM window_pairs
    JOIN window_words first_words (corpus, start_year, w1, c1) USING (corpus, start_year, w1)
    JOIN window_words second_words (corpus, start_year, w2, c2) USING (corpus, start_year, w2)
    JOIN (SELECT corpus, start_year, sum(c) AS n FROM window_words GROUP BY ALL)
        USING (corpus, start_year)
    WHERE c1 > 0 AND c2 > 0
)
SELECT corpus, start_year,
       row_number() OVER (PARTITION BY corpus, start_year ORDER BY $strength)::INT AS rank,
       w1, w2, c12, llr
FROM window_scores
QUALIFY rank <= 100
