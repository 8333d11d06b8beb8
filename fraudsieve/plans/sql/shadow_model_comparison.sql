-- Payments by their band under either model.
-- uses: bands
SELECT deployed.risk_band, shadow.risk_band AS shadow_band, count(*) AS transactions,
       sum(class_label)::BIGINT AS actual_frauds,
       count(*) FILTER (change = 1) AS alerts_gained, count(*) FILTER (change = -1) AS alerts_lost,
       count(*) FILTER (change * class_label = 1) AS frauds_gained,
       count(*) FILTER (change * class_label = -1) AS frauds_lost
FROM (SELECT *, (shadow_score >= 0.5)::INT - (score >= 0.5)::INT AS change
      FROM score_log
      WHERE score BETWEEN 0 AND 1 AND shadow_score BETWEEN 0 AND 1 AND NOT isnan(score) AND NOT isnan(shadow_score)
      QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score_id DESC) = 1)
JOIN transactions USING (txn_id)
JOIN bands AS deployed ON score >= deployed.lowest AND score < deployed.beyond
JOIN bands AS shadow ON shadow_score >= shadow.lowest AND shadow_score < shadow.beyond
GROUP BY ALL
