SELECT corpus, decade, rank, w1, w2, llr,
       EXISTS (
           FROM records
           WHERE well_formed AND delivery = (SELECT max(delivery) FROM records)
             AND corpus = new_report.corpus AND decade = new_report.decade
       ) AS refreshed
FROM new_report
