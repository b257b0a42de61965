SELECT corpus, decade, w1, w2, llr, c12 / c1 AS forward_share, c12 / c2 AS backward_share
FROM strong
QUALIFY row_number() OVER (PARTITION BY corpus, decade, w1 ORDER BY $strength) = 1
    AND row_number() OVER (PARTITION BY corpus, decade, w2 ORDER BY $strength) = 1
