-- Fraud by tenth of the ranking.
-- uses: scored
SELECT *, sum(actual_frauds) OVER (ORDER BY decile) / greatest(sum(actual_frauds) OVER (), 1) AS cumulative_capture,
       fraud_rate * sum(transactions) OVER () / greatest(sum(actual_frauds) OVER (), 1) AS lift
FROM (SELECT decile, count(*) AS transactions, sum(actual_fraud)::BIGINT AS actual_frauds,
             avg(actual_fraud) AS fraud_rate,
             min(fraud_probability) AS min_probability, avg(fraud_probability) AS avg_probability
      FROM (SELECT *, (10 * (row_number() OVER (ORDER BY fraud_probability DESC, txn_id) - 1)
                       // count(*) OVER () + 1)::INT AS decile
            FROM scored)
      GROUP BY decile)
