SELECT corpus, decade, rank, w1 || ' ' || w2 AS collocation, llr FROM report
