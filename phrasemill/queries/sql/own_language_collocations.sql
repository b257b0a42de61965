WITH unlisted AS (
    SELECT * FROM word_sums ANTI JOIN listed own (corpus, word) USING (corpus, word) WHERE c > 0
),
with_first AS MATERIALIZED (
    FROM pair_sums JOIN unlisted first_words (corpus, decade, w1, c1) USING (corpus, decade, w1)
),
own_scores AS (
    SELECT *, $llr AS llr
    FROM with_first
    JOIN unlisted second_words (corpus, decade, w2, c2) USING (corpus, decade, w2)
    JOIN totals USING (corpus, decade)
)
SELECT corpus, decade, $decade_rank AS rank, w1, w2, c12, llr,
       w1 IN (FROM stop) OR w2 IN (FROM stop) AS otherwise_stopped
FROM own_scores
QUALIFY rank <= 100
