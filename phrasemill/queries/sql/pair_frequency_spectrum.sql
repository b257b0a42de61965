SELECT corpus, decade, c12,
       count(*) AS pairs,
       (sum(count(*)) OVER from_the_top)::BIGINT AS pairs_kept,
       (sum(count(rank)) OVER from_the_top)::BIGINT AS report_rows_kept
FROM scores LEFT JOIN report USING (corpus, decade, w1, w2, c12)
GROUP BY corpus, decade, c12
WINDOW from_the_top AS (PARTITION BY corpus, decade ORDER BY c12 DESC)
