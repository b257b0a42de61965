WITH earlier AS (
    SELECT corpus, decade::BIGINT + 10 AS decade, w1, w2, rank AS previous_rank FROM report
),
comparable AS (SELECT corpus, decade FROM report INTERSECT SELECT corpus, decade FROM earlier)
SELECT corpus, decade::INT AS decade, w1, w2, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered'
            WHEN rank IS NULL THEN 'left'
            ELSE 'stayed'
       END AS status,
       previous_rank - rank AS places_gained
FROM (FROM report FULL JOIN earlier USING (corpus, decade, w1, w2))
SEMI JOIN comparable USING (corpus, decade)
