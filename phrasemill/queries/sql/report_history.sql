WITH steps AS (
    SELECT as_of, row_number() OVER by_time AS step, lead(as_of) OVER by_time AS next_delivery
    FROM (SELECT DISTINCT delivery AS as_of FROM records)
    WINDOW by_time AS (ORDER BY as_of)
),
words_so_far AS (
    SELECT step, corpus, decade, word, sum(match_count)::BIGINT AS c
    FROM new_words JOIN steps ON delivery <= as_of
    GROUP BY ALL
),
pairs_so_far AS (
    SELECT step, corpus, decade, w1, w2, sum(match_count)::BIGINT AS c12
    FROM new_free_pairs JOIN steps ON delivery <= as_of
    GROUP BY ALL
),
reports AS (
    SELECT *, row_number() OVER (PARTITION BY step, corpus, decade ORDER BY $strength)::INT AS rank
    FROM (
        SELECT *, $llr AS llr
        FROM pairs_so_far
        JOIN words_so_far first_words (step, corpus, decade, w1, c1) USING (step, corpus, decade, w1)
        JOIN words_so_far other_words (step, corpus, decade, w2, c2) USING (step, corpus, decade, w2)
        JOIN (SELECT step, corpus, decade, sum(c)::BIGINT AS n FROM words_so_far GROUP BY ALL)
            USING (step, corpus, decade)
        WHERE c1 > 0 AND c2 > 0
    )
    QUALIFY rank <= 100
),
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY corpus, decade, rank, w1, w2 ORDER BY step) AS run
    FROM reports JOIN steps USING (step)
)
SELECT corpus, decade, rank, min(as_of) AS from_delivery,
       last(next_delivery ORDER BY step) AS until_delivery, w1, w2
FROM runs
GROUP BY corpus, decade, rank, w1, w2, run
