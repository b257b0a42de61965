WITH widespread AS (
    SELECT corpus, decade, w1, w2, sum(volume_count)::BIGINT AS volumes
    FROM pairs
    WHERE volume_count IS NOT NULL
    GROUP BY ALL
    HAVING volumes >= 5 AND sum(match_count) <= 5 * sum(volume_count)
)
SELECT corpus, decade, $decade_rank AS rank, w1, w2, c12, llr, volumes
FROM scores JOIN widespread USING (corpus, decade, w1, w2)
QUALIFY rank <= 100
