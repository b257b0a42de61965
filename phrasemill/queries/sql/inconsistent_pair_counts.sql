SELECT corpus, decade, w1, w2, c12, c1, c2, n,
       CASE WHEN c12 < 0 THEN 'negative_pair'
            WHEN c12 > c1 THEN 'above_first_word'
            WHEN c12 > c2 THEN 'above_second_word'
            WHEN c1 >= n OR c2 >= n THEN 'word_fills_decade'
            ELSE 'above_total'
       END AS reason
FROM scores
WHERE NOT consistent
