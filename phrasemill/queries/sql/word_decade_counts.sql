SELECT corpus, decade, word, c, if(n > 0, c / n, NULL) AS share
FROM word_sums JOIN totals USING (corpus, decade)
WHERE c > 0 AND word NOT IN (FROM stop)
