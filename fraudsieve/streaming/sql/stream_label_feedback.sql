-- Latest verdicts by band.
-- uses: scored, merge_label_updates
SELECT risk_band, count(*) AS reviewed, sum(current_label)::BIGINT AS confirmed_frauds,
       sum(label_changed)::BIGINT AS overturned, avg(current_label) AS confirmed_rate
FROM scored JOIN merge_label_updates USING (txn_id)
WHERE update_id IS NOT NULL
GROUP BY ALL
