SELECT kind, corpus, record_key, value,
       CASE WHEN value IS NULL OR len(fields) < 3 THEN 'too_few_fields'
            WHEN year IS NULL THEN 'bad_year'
            WHEN match_count IS NULL THEN 'bad_count'
            ELSE 'not_two_words'
       END AS reason,
       reason IN ('bad_year', 'bad_count') AS fatal
FROM records
WHERE NOT well_formed OR kind = 'bigram' AND len(pieces) <> 2
