SELECT corpus, decade, w1, w2,
       report.rank AS old_rank, new_report.rank AS new_rank,
       report.llr AS old_llr, new_report.llr AS new_llr,
       CASE WHEN old_rank IS NULL THEN 'added'
            WHEN new_rank IS NULL THEN 'removed'
            WHEN old_rank = new_rank THEN 'same'
            ELSE 'moved'
       END AS status
FROM report FULL JOIN new_report USING (corpus, decade, w1, w2)
