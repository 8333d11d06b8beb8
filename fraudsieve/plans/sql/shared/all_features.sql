-- Features of labelled and live payments under the train cutoffs. Live rows have no split.
-- uses: payments, live_payments, stratified_split, amount_cutoffs, tail_cutoffs
SELECT txn_id, split, class_label, time_sec, signals, amount,
       ln(if(amount > -1, 1 + amount, NULL)) AS log_amount,
       if(amount > amount_high, 1, 0) AS is_high_amount,
       if(amount > amount_very_high, 1, 0) AS is_very_high_amount,
       if(amount < amount_micro, 1, 0) AS is_micro_amount,
       ((floor(time_sec / 3600)::BIGINT % 24 + 24) % 24)::INT AS hour_proxy,
       if(hour_proxy = 23 OR hour_proxy <= 4, 1, 0) AS is_night_proxy,
       [if(abs(signals[i]) > tails[i], 1, 0) FOR i IN range(1, 29)] AS extreme_flags,
       list_sum(extreme_flags)::INT AS extreme_v_count,
       list_avg([abs(signal) FOR signal IN signals]) AS pca_anomaly_score
FROM (SELECT *, list_value(*COLUMNS('^v\d+$')) AS signals
      FROM (SELECT * FROM payments JOIN stratified_split USING (txn_id, class_label)
            UNION ALL BY NAME
            SELECT * FROM live_payments)),
     amount_cutoffs,
     (SELECT list(cutoff ORDER BY feature[2:]::INT) AS tails FROM tail_cutoffs)
