-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are mapped first.
WITH spellings AS (
    SELECT word, nfc_normalize(lower(regexp_replace(
               replace(nfc_normalize(word), 'İ', 'i' || chr(775)),
               '([\p{Lu}\p{Ll}]\p{Mn}*)Σ(\p{Mn}*(?:[^\p{Lu}\p{Ll}\p{Mn}]|\z))', '\1ς\2', 'g'
           ))) AS folded
    FROM (SELECT word FROM words UNION SELECT unnest([w1, w2]) FROM pairs UNION FROM stop)
),
folded_words AS (
    SELECT corpus, decade, folded, sum(c) AS folded_count
    FROM word_sums JOIN spellings USING (word)
    WHERE folded NOT IN (SELECT folded FROM stop JOIN spellings USING (word))
    GROUP BY ALL
    HAVING folded_count > 0
),
folded_pairs AS (
    SELECT corpus, decade, a.folded AS w1, b.folded AS w2,
           sum(c12)::BIGINT AS c12, count(*)::INT AS spellings
    FROM pair_sums JOIN spellings a ON a.word = w1 JOIN spellings b ON b.word = w2
    GROUP BY corpus, decade, a.folded, b.folded
),
with_first AS MATERIALIZED (
    FROM folded_pairs JOIN folded_words firsts (corpus, decade, w1, c1) USING (corpus, decade, w1)
),
folded_scores AS (
    SELECT *, $llr AS llr
    FROM with_first
    JOIN folded_words second_words (corpus, decade, w2, c2) USING (corpus, decade, w2)
    JOIN totals USING (corpus, decade)
)
SELECT corpus, decade, $decade_rank AS rank, w1, w2, c12, llr, spellings
FROM folded_scores
QUALIFY rank <= 100
