-- The head of the reason summary, rounded.
-- uses: reason_summary
SELECT alert_reason, alerts, actual_frauds, round(fraud_rate::DECIMAL(18, 14), 6)::DOUBLE AS fraud_rate
FROM reason_summary
ORDER BY alerts DESC, alert_reason
LIMIT 10
