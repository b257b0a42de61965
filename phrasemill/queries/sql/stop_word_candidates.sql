WITH used AS (SELECT corpus, w1, w2 FROM pairs GROUP BY ALL HAVING sum(match_count) > 0),
sides AS (SELECT corpus, unnest([w1, w2]) AS word, unnest([w2, w1]) AS other FROM used),
leaders AS (
    SELECT corpus, word, count(DISTINCT other) AS neighbours,
           row_number() OVER (PARTITION BY corpus ORDER BY neighbours DESC, word)::INT AS rank
    FROM sides
    WHERE word NOT IN (FROM stop)
    GROUP BY corpus, word
    QUALIFY rank <= 100
)
SELECT corpus, rank, word, neighbours,
       (SELECT count(*) FROM report WHERE corpus = leaders.corpus AND word IN (w1, w2))
           AS report_rows
FROM leaders
