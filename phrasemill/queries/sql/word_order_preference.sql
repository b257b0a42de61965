SELECT corpus, decade, w1, w2, c12 AS forward_count, reverse_count,
       c12 / (c12::HUGEINT + reverse_count) AS forward_share
FROM free_sums
JOIN free_sums reversed (corpus, decade, w2, w1, reverse_count) USING (corpus, decade, w1, w2)
WHERE reverse_count > 0 AND (c12 > reverse_count OR c12 = reverse_count AND w1 < w2)
