SELECT corpus, decade,
       if(attracted, 'attracted', 'repelled') AS direction,
       row_number() OVER (PARTITION BY corpus, decade, attracted ORDER BY $strength)::INT AS rank,
       w1, w2, c12, c1::HUGEINT * c2 / n AS expected, llr
FROM scores
WHERE consistent AND $excess <> 0
QUALIFY rank <= 100
