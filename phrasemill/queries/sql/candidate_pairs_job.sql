SELECT corpus, decade, w1, w2, c12, c1 FROM new_candidates
