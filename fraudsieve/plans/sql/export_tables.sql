-- The rows and frauds that each export should hold.
-- uses: scored_transactions, threshold_sweep, rules_vs_model
WITH alerts AS (
    SELECT * FROM scored_transactions WHERE alert_flag = 1
), totals(table_name, row_count, frauds) AS (
    SELECT 'threshold_analysis_' || split, count(*), sum(frauds_caught) FROM threshold_sweep GROUP BY ALL
    UNION ALL
    SELECT 'dashboard_threshold_' || replace(split, 'validation', 'val'), count(*), sum(frauds_caught)
    FROM threshold_sweep GROUP BY ALL
    UNION ALL
    SELECT 'rules_vs_model', count(*), sum(frauds_caught) FROM rules_vs_model
    UNION ALL
    SELECT 'scored_test_transactions', count(*), sum(actual_fraud) FROM scored_transactions
    UNION ALL
    SELECT 'risk_band_summary', count(DISTINCT risk_band), sum(actual_fraud) FROM scored_transactions
    UNION ALL
    SELECT 'dashboard_hourly', count(DISTINCT hour_proxy), sum(actual_fraud)
    FROM scored_transactions WHERE hour_proxy IS NOT NULL
    UNION ALL
    SELECT 'high_risk_alert_queue', count(*), sum(actual_fraud) FROM alerts
    UNION ALL
    SELECT 'top_100_alerts', count(*), sum(actual_fraud)
    FROM (SELECT * FROM alerts ORDER BY fraud_probability DESC, amount DESC NULLS LAST, txn_id LIMIT 100)
    UNION ALL
    SELECT 'dashboard_queue_summary', count(DISTINCT risk_band), sum(actual_fraud) FROM alerts
    UNION ALL
    SELECT 'dashboard_alert_reasons', count(DISTINCT alert_reason), sum(actual_fraud) FROM alerts
)
SELECT table_name, row_count, coalesce(frauds, 0)::BIGINT AS fraud_total FROM totals
