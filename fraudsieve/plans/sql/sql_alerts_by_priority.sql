-- The queue summary, with a rounded fraud rate.
-- uses: queue_summary
SELECT review_priority, alerts AS transactions, actual_frauds,
       round((actual_frauds / alerts)::DECIMAL(18, 14), 6)::DOUBLE AS fraud_rate
FROM queue_summary
