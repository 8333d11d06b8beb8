-- The band summary, rounded.
-- uses: risk_band_summary
SELECT risk_band, transactions, actual_frauds, round(fraud_rate::DECIMAL(18, 14), 6)::DOUBLE AS fraud_rate,
       round(avg_probability::DECIMAL(18, 13), 6)::DOUBLE AS avg_probability
FROM risk_band_summary
