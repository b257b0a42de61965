WITH closed AS (
    SELECT corpus, decade, word, count(*) AS found
    FROM links one (corpus, decade, word, a)
    JOIN links other (corpus, decade, word, b) USING (corpus, decade, word)
    JOIN links across (corpus, decade, a, b) USING (corpus, decade, a, b)
    WHERE a < b
    GROUP BY ALL
)
SELECT corpus, decade, word, degree,
       coalesce(found, 0) AS triangles,
       if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM (SELECT corpus, decade, word, count(*) AS degree FROM links GROUP BY ALL)
LEFT JOIN closed USING (corpus, decade, word)
