-- All hours, rounded.
-- uses: hours
SELECT * REPLACE (round(fraud_rate::DECIMAL(18, 14), 6)::DOUBLE AS fraud_rate) FROM hours
