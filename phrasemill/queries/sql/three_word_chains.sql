WITH chains AS (
    SELECT a.corpus, a.decade, a.w1, a.w2, b.w2 AS w3,
           greatest(a.llr, b.llr) AS weaker_llr, least(a.llr, b.llr) AS stronger_llr
    FROM strong a JOIN strong b ON (a.corpus, a.decade, a.w2) = (b.corpus, b.decade, b.w1)
    WHERE a.w1 <> a.w2 AND b.w1 <> b.w2 AND a.w1 <> b.w2
)
SELECT corpus, decade,
       row_number() OVER (
           PARTITION BY corpus, decade
           ORDER BY round(weaker_llr, 6), round(stronger_llr, 6), w1, w2, w3
       )::INT AS rank,
       w1, w2, w3, weaker_llr, stronger_llr
FROM chains
QUALIFY rank <= 100
