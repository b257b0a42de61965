SELECT corpus, a.word AS word_a, b.word AS word_b,
       count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
FROM contexts a JOIN contexts b USING (corpus, context)
WHERE a.word < b.word AND a.size >= 10 AND b.size >= 10
GROUP BY corpus, a.word, b.word, a.size, b.size
HAVING 5 * shared >= 2 * (a.size + b.size - shared)
