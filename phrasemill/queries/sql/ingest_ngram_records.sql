SELECT kind, corpus, record_key, ngram, year, decade, match_count FROM records WHERE well_formed
