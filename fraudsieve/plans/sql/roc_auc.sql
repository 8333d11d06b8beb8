-- ROC AUC over all scored payments.
-- uses: scored, ranking_quality
SELECT count(*) FILTER (actual_fraud = 1) AS frauds, count(*) FILTER (actual_fraud = 0) AS non_frauds,
       (SELECT roc_auc FROM ranking_quality WHERE population = 'all') AS roc_auc
FROM scored
