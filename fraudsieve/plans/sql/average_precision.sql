-- Average precision over all scored payments.
-- uses: scored, ranking_quality
SELECT count(*) AS transactions, count(*) FILTER (actual_fraud = 1) AS frauds,
       (SELECT average_precision FROM ranking_quality WHERE population = 'all') AS average_precision
FROM scored
