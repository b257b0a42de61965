-- The relations that the statements have in common.
WITH listed AS (
    SELECT DISTINCT
        list_name, regexp_replace(line, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS word
    FROM stopword_lines
    WHERE word <> ''
),
stop AS (SELECT DISTINCT word FROM listed),

-- The stored edition: typed yearly counts.
words AS (
    SELECT *, year - year % 10 AS decade
    FROM word_years
    WHERE word IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL
),
pairs AS (
    SELECT *, year - year % 10 AS decade
    FROM pair_years
    WHERE w1 IS NOT NULL AND w2 IS NOT NULL AND year IS NOT NULL AND match_count IS NOT NULL
),
free_pairs AS (SELECT * FROM pairs WHERE w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop)),
totals AS (SELECT corpus, decade, sum(match_count)::BIGINT AS n FROM words GROUP BY ALL),
word_sums AS (SELECT corpus, decade, word, sum(match_count)::BIGINT AS c FROM words GROUP BY ALL),
pair_sums AS (
    SELECT corpus, decade, w1, w2, sum(match_count)::BIGINT AS c12 FROM pairs GROUP BY ALL
),
free_sums AS (
    SELECT corpus, decade, w1, w2, sum(match_count)::BIGINT AS c12 FROM free_pairs GROUP BY ALL
),
covered_years AS (
    SELECT corpus, year, sum(match_count)::BIGINT AS n FROM words GROUP BY ALL HAVING n > 0
),
free_years AS (
    SELECT corpus, w1, w2, year, sum(match_count)::BIGINT AS matches FROM free_pairs GROUP BY ALL
),
scores AS (
    SELECT *, $llr AS llr, $consistent AS consistent, consistent AND $excess > 0 AS attracted
    FROM free_sums
    JOIN word_sums first_words (corpus, decade, w1, c1) USING (corpus, decade, w1)
    JOIN word_sums second_words (corpus, decade, w2, c2) USING (corpus, decade, w2)
    JOIN totals USING (corpus, decade)
    WHERE c1 > 0 AND c2 > 0
),
report AS (SELECT *, $decade_rank AS rank FROM scores QUALIFY rank <= 100),
strong AS (SELECT * FROM scores WHERE attracted AND c12 >= 5 AND llr <= -5.414),
links AS (
    SELECT corpus, decade, word, neighbour, sum(c12) AS weight
    FROM (SELECT *, unnest([w1, w2]) AS word, unnest([w2, w1]) AS neighbour FROM strong)
    WHERE w1 <> w2
    GROUP BY ALL
),

-- The stored edition over all years.
all_time_words AS (SELECT corpus, word, sum(match_count)::BIGINT AS c FROM words GROUP BY ALL),
all_time_scores AS (
    SELECT *, $llr AS llr, $consistent AS consistent, consistent AND $excess > 0 AS attracted
    FROM (SELECT corpus, w1, w2, sum(match_count)::BIGINT AS c12 FROM free_pairs GROUP BY ALL)
    JOIN all_time_words first_words (corpus, w1, c1) USING (corpus, w1)
    JOIN all_time_words second_words (corpus, w2, c2) USING (corpus, w2)
    JOIN (SELECT corpus, sum(match_count)::BIGINT AS n FROM words GROUP BY ALL) USING (corpus)
    WHERE c1 > 0 AND c2 > 0
),
contexts AS (
    SELECT *, count(*) OVER (PARTITION BY corpus, word) AS size
    FROM (
        SELECT corpus, unnest([w1, w2]) AS word, unnest(['>' || w2, '<' || w1]) AS context,
               ln(c12::DOUBLE * n / (c1::DOUBLE * c2)) AS weight
        FROM all_time_scores
        WHERE attracted
    )
),

-- The new edition: raw records.
records AS (
    SELECT *,
           string_split(rtrim(value, chr(9)), chr(9)) AS fields,
           fields[1] AS ngram,
           string_split(rtrim(ngram, ' '), ' ') AS pieces,
           if(regexp_full_match(fields[2], '[+-]?[0-9]+'), try_cast(fields[2] AS INT), NULL)
               AS year,
           if(regexp_full_match(fields[3], '[+-]?[0-9]+'), try_cast(fields[3] AS BIGINT), NULL)
               AS match_count,
           year - year % 10 AS decade,
           year IS NOT NULL AND match_count IS NOT NULL AS well_formed
    FROM (
        SELECT 'unigram' AS kind, * FROM unigram_records
        UNION ALL
        SELECT 'bigram', * FROM bigram_records
    )
),
new_words AS (SELECT *, ngram AS word FROM records WHERE kind = 'unigram' AND well_formed),
new_pairs AS (
    SELECT *, pieces[1] AS w1, pieces[2] AS w2
    FROM records
    WHERE kind = 'bigram' AND well_formed AND len(pieces) = 2
),
new_free_pairs AS (SELECT * FROM new_pairs WHERE w1 NOT IN (FROM stop) AND w2 NOT IN (FROM stop)),
new_totals AS (SELECT corpus, decade, sum(match_count)::BIGINT AS n FROM new_words GROUP BY ALL),
new_word_counts AS (
    SELECT corpus, decade, word, sum(match_count)::BIGINT AS c
    FROM new_words
    GROUP BY ALL
    HAVING c > 0
),
new_candidates AS (
    SELECT *
    FROM (
        SELECT corpus, decade, w1, w2, sum(match_count)::BIGINT AS c12
        FROM new_free_pairs
        GROUP BY ALL
    )
    JOIN new_word_counts first_words (corpus, decade, w1, c1) USING (corpus, decade, w1)
),
new_scores AS (
    SELECT *, $llr AS llr
    FROM new_candidates
    JOIN new_word_counts second_words (corpus, decade, w2, c2) USING (corpus, decade, w2)
    JOIN new_totals USING (corpus, decade)
),
new_report AS (SELECT *, $decade_rank AS rank FROM new_scores QUALIFY rank <= 100),

-- Readers' verdicts.
pair_labels AS (
    SELECT corpus, w1, w2,
           min(judgment_id) AS first_judgment,
           CASE sign(count(*) FILTER (verdict = 'good') - count(*) FILTER (verdict = 'bad'))
               WHEN 1 THEN 'good' WHEN -1 THEN 'bad'
           END AS label
    FROM pair_judgments
    WHERE w1 IS NOT NULL AND w2 IS NOT NULL
    GROUP BY corpus, w1, w2
)
