WITH sets AS (SELECT corpus, decade, list((w1, w2)) AS members FROM strong GROUP BY ALL)
SELECT corpus, a.decade AS decade_a, b.decade AS decade_b,
       len(a.members) AS pairs_a, len(b.members) AS pairs_b,
       len(list_intersect(a.members, b.members)) AS shared,
       shared / (pairs_a + pairs_b - shared) AS jaccard
FROM sets a JOIN sets b USING (corpus)
WHERE a.decade < b.decade
