SELECT corpus, decade, depth,
       count(*) FILTER (label = 'good') AS good,
       count(*) FILTER (label = 'bad') AS bad,
       count(*) FILTER (label IS NULL) AS unlabelled,
       good / nullif(good + bad, 0) AS good_share
FROM (SELECT *, unnest([10, 50, 100]) AS depth FROM report)
LEFT JOIN pair_labels USING (corpus, w1, w2)
WHERE rank <= depth
GROUP BY corpus, decade, depth
