WITH RECURSIVE reached (corpus, decade, word, hops, origin) USING KEY (corpus, decade, word) AS (
    SELECT DISTINCT corpus, decade, word, 0, word
    FROM links
    SEMI JOIN (SELECT corpus, unnest([w1, w2]) AS word FROM pair_labels WHERE label = 'good')
        USING (corpus, word)
    UNION ALL
    SELECT corpus, decade, neighbour, min(hops) + 1, min(origin)
    FROM reached
    JOIN links USING (corpus, decade, word)
    ANTI JOIN recurring.reached known (corpus, decade, neighbour) USING (corpus, decade, neighbour)
    GROUP BY corpus, decade, neighbour
)
SELECT * FROM reached
