SELECT kind, corpus, delivery,
       count(*) FILTER (well_formed) AS accepted,
       count(*) FILTER (NOT well_formed) AS rejected,
       sum(if(well_formed, match_count, 0))::BIGINT AS match_sum
FROM records
GROUP BY ALL
