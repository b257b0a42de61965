-- Only a word that is smaller than all of its neighbours can name a family.
WITH RECURSIVE reached (corpus, decade, word, root) AS (
    SELECT corpus, decade, word, word FROM links GROUP BY ALL HAVING word < min(neighbour)
    UNION
    SELECT corpus, decade, neighbour, root
    FROM reached JOIN links USING (corpus, decade, word)
    WHERE root < neighbour
)
SELECT *, count(*) OVER (PARTITION BY corpus, decade, family) AS family_size
FROM (SELECT corpus, decade, word, min(root) AS family FROM reached GROUP BY ALL)
