WITH seen AS (
    SELECT corpus, decade, unnest([w1, w2]) AS word, unnest(['>' || w2, '<' || w1]) AS context,
           c12::DOUBLE AS weight
    FROM free_sums
    WHERE c12 > 0
),
earlier AS (
    SELECT corpus, decade::BIGINT + 10 AS decade, word, context, weight AS before FROM seen
),
compared AS (
    SELECT corpus, decade, word,
           count(weight * before) AS shared,
           coalesce(sum(weight * before), 0) / sqrt(sum(weight ** 2) * sum(before ** 2)) AS cosine
    FROM seen FULL JOIN earlier USING (corpus, decade, word, context)
    GROUP BY ALL
    HAVING count(weight) >= 5 AND count(before) >= 5
)
SELECT * REPLACE (decade::INT AS decade) FROM compared
