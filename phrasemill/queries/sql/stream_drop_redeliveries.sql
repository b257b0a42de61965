SELECT DISTINCT corpus, record_key, counted_at, value FROM bigram_records
