SELECT corpus, decade, w1, w2, c12, c1, c2, n,
       c1 - c12 AS first_only,
       c2 - c12 AS second_only,
       n - c1 - c2 + c12 AS neither,
       c1::HUGEINT * c2 / nullif(n, 0) AS expected
FROM scores
