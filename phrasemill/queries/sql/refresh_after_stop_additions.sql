WITH added AS (
    SELECT word FROM word_sums
    WHERE word = ','
       OR translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (FROM stop)
)
SELECT corpus, decade, $decade_rank AS rank, w1, w2, llr, previous_rank
FROM scores
LEFT JOIN (SELECT corpus, decade, w1, w2, rank AS previous_rank FROM report)
    USING (corpus, decade, w1, w2)
WHERE w1 NOT IN (FROM added) AND w2 NOT IN (FROM added)
QUALIFY rank <= 100
