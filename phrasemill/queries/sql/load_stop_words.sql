SELECT word, count(*)::INT AS list_count FROM listed GROUP BY word
