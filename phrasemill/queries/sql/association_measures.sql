SELECT corpus, decade, w1, w2, llr,
       log2(c12 / expected) AS pmi,
       pmi / log2(n / c12) AS npmi,
       (c12 - expected) / sqrt(c12) AS t_score,
       2 * c12::DOUBLE / (c1::DOUBLE + c2) AS dice,
       n * pow($excess, 2) / (c1::DOUBLE * c2 * (n - c1) * (n - c2)) AS chi_square
FROM (SELECT *, c1::HUGEINT * c2 / n AS expected FROM scores WHERE consistent AND c12 > 0)
