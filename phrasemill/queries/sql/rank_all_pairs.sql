SELECT corpus, decade, w1, w2, llr,
       $decade_rank::BIGINT AS rank,
       rank / count(*) OVER (PARTITION BY corpus, decade) AS top_share
FROM scores
