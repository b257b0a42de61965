SELECT corpus, decade, rank, w1, w2, c12, llr FROM new_report
