-- ROC AUC and average precision of each split and of all payments.
-- uses: standings
SELECT population,
       avg((caught - tied_frauds / 2) / nullif(frauds, 0)) FILTER (actual_fraud = 0) AS roc_auc,
       avg(caught / alerts) FILTER (actual_fraud = 1) AS average_precision
FROM standings
GROUP BY ALL
