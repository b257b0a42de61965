WITH bigrams AS (SELECT *, pieces[1] AS w1, pieces[2] AS w2 FROM records WHERE kind = 'bigram'),
outcomes AS (
    SELECT corpus, if(well_formed, match_count, 0) AS matches,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN len(pieces) <> 2 THEN 'not_two_words'
                WHEN w1 IN (FROM stop) OR w2 IN (FROM stop) THEN 'stop_word'
                WHEN first_words.c1 IS NULL THEN 'no_first_count'
                WHEN new_scores.c2 IS NULL THEN 'no_second_count'
                WHEN rank IS NOT NULL THEN 'reported'
                WHEN isnan(new_scores.llr) THEN 'nan_score'
                ELSE 'below_top'
           END AS outcome
    FROM bigrams
    LEFT JOIN new_word_counts first_words (corpus, decade, w1, c1) USING (corpus, decade, w1)
    LEFT JOIN new_scores USING (corpus, decade, w1, w2)
    LEFT JOIN new_report USING (corpus, decade, w1, w2)
)
SELECT corpus, outcome, count(*) AS records, sum(matches)::BIGINT AS match_sum
FROM outcomes
GROUP BY ALL
