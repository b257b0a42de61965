SELECT corpus, decade, w1, w2, llr FROM new_scores
