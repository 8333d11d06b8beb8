-- Each threshold in money.
-- uses: scored, thresholds
SELECT threshold, count(*) FILTER (alerted) AS alerts_generated,
       coalesce(sum(paid) FILTER (alerted AND fraud), 0) AS caught_amount,
       coalesce(sum(paid) FILTER (NOT alerted AND fraud), 0) AS missed_amount,
       coalesce(sum(paid) FILTER (alerted AND NOT fraud), 0) AS false_alert_amount,
       coalesce(caught_amount / nullif(caught_amount + missed_amount, 0), 0) AS amount_capture_rate
FROM (SELECT threshold, fraud_probability >= threshold AS alerted, actual_fraud = 1 AS fraud,
             greatest(amount, 0) AS paid
      FROM thresholds LEFT JOIN scored ON true)
GROUP BY threshold
