-- The five sections over the triaged test split.
-- uses: scored_transactions, bands
WITH lines(section, group_value, sort_key, row_count, fraud_rate) AS (
    SELECT 'Fraud rate by risk band', risk_band, lowest, count(*), avg(actual_fraud)
    FROM scored_transactions JOIN bands USING (risk_band) GROUP BY ALL
    UNION ALL
    SELECT 'Alerts by review priority', review_priority, -count(*), count(*), avg(actual_fraud)
    FROM scored_transactions WHERE alert_flag = 1 GROUP BY ALL
    UNION ALL
    SELECT 'Top alert reasons', alert_reason, -count(*), count(*), avg(actual_fraud)
    FROM scored_transactions WHERE alert_flag = 1 GROUP BY ALL
    UNION ALL
    SELECT 'Hourly breakdown', hour_proxy::VARCHAR, hour_proxy, count(*), avg(actual_fraud)
    FROM scored_transactions GROUP BY ALL
    UNION ALL
    SELECT 'Amount by alert status', alert_flag::VARCHAR, alert_flag, count(*), avg(actual_fraud)
    FROM scored_transactions GROUP BY ALL
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY sort_key NULLS FIRST, group_value)::INT AS row_no,
       group_value, row_count, round(fraud_rate::DECIMAL(18, 14), 6)::DOUBLE AS fraud_rate
FROM lines
QUALIFY section != 'Top alert reasons' OR row_no <= 10
