-- Quality per class, with accuracy and averages.
-- uses: confusion_matrix
WITH classes AS (
    SELECT label::VARCHAR AS row_label,
           sum(transactions) FILTER (actual_fraud = label) AS support,
           sum(transactions) FILTER (predicted_fraud = label) AS predicted,
           sum(transactions) FILTER (actual_fraud = label AND predicted_fraud = label) AS correct,
           correct / greatest(predicted, 1) AS precision,
           correct / greatest(support, 1) AS recall,
           2 * correct / greatest(predicted + support, 1) AS f1
    FROM confusion_matrix, range(2) AS labels(label)
    GROUP BY label
)
SELECT row_label, round(COLUMNS(['precision', 'recall', 'f1'])::DECIMAL(18, 13), 4)::DOUBLE, support::BIGINT AS support
FROM (SELECT row_label, precision, recall, f1, support FROM classes
      UNION ALL
      SELECT 'accuracy', NULL, NULL, sum(correct) / greatest(sum(support), 1), sum(support) FROM classes
      UNION ALL
      SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM classes
      UNION ALL
      SELECT 'weighted avg', sum(COLUMNS(['precision', 'recall', 'f1']) * support) / greatest(sum(support), 1),
             sum(support)
      FROM classes)
