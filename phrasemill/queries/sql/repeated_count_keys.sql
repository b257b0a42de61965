SELECT corpus, w1, w2, year,
       count(*) AS row_count,
       count(*) FILTER (copy = 1) AS distinct_rows,
       sum(match_count)::BIGINT AS match_sum,
       (sum(match_count) FILTER (copy = 1))::BIGINT AS match_sum_distinct
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY corpus, w1, w2, year, match_count, page_count, volume_count
    ) AS copy
    FROM pairs
)
GROUP BY ALL
HAVING row_count > 1
