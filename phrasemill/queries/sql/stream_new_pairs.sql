SELECT corpus, w1, w2 FROM new_free_pairs WHERE match_count > 0
EXCEPT
SELECT corpus, w1, w2 FROM pairs
