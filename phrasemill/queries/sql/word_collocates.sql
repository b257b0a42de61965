SELECT corpus, decade, word, side,
       row_number() OVER (PARTITION BY corpus, decade, word, side ORDER BY $strength)::INT AS rank,
       collocate, c12, llr
FROM (
    SELECT *, unnest([w1, w2]) AS word, unnest(['right', 'left']) AS side,
           unnest([w2, w1]) AS collocate
    FROM scores
    WHERE attracted
)
QUALIFY rank <= 5
