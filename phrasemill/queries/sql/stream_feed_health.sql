SELECT corpus, date_trunc('hour', counted_at) AS hour_start,
       count(*) AS records,
       count(*) FILTER (NOT well_formed) AS malformed,
       sum(if(well_formed, match_count, 0))::BIGINT AS match_sum,
       min(delivery) AS first_delivery,
       max(delivery) AS last_delivery
FROM records
WHERE kind = 'bigram'
GROUP BY ALL
