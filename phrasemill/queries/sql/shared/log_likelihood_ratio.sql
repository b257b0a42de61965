-- The score of the columns c12, c1, c2 and n.
CASE
    WHEN n = 0 OR c1 = 0 OR n = c1
        OR c2 / n NOT BETWEEN 0 AND 1
        OR c12 / c1 NOT BETWEEN 0 AND 1
        OR (c2 - c12) / (n - c1) NOT BETWEEN 0 AND 1
    THEN 'NaN'::DOUBLE
    ELSE if(c2 IN (0, n), 0, c12 * ln(c2 / n) + (c1 - c12) * ln(1 - c2 / n))
        + if(c2 IN (0, n), 0, (c2 - c12) * ln(c2 / n) + (n - c1 - c2 + c12) * ln(1 - c2 / n))
        - if(c12 IN (0, c1), 0, c12 * ln(c12 / c1) + (c1 - c12) * ln(1 - c12 / c1))
        - if(c2 - c12 IN (0, n - c1), 0,
             (c2 - c12) * ln((c2 - c12) / (n - c1))
             + (n - c1 - c2 + c12) * ln(1 - (c2 - c12) / (n - c1)))
END
