WITH units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY corpus, word)) AS unit
    FROM contexts
    WHERE size >= 10
)
SELECT corpus, a.word AS word_a, b.word AS word_b, sum(a.unit * b.unit) AS cosine
FROM units a JOIN units b USING (corpus, context)
WHERE a.word < b.word
GROUP BY ALL
HAVING cosine >= 0.5
