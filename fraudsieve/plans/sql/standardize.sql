-- All inputs, filled and scaled by train statistics.
-- uses: filled_inputs
SELECT txn_id, split, x[1] AS time_sec, x[2:29] AS signals, x[30] AS amount, x[31] AS log_amount,
       x[32] AS is_high_amount, x[33] AS is_very_high_amount, x[34] AS is_micro_amount,
       x[35] AS hour_proxy, x[36] AS is_night_proxy, x[37:64] AS extreme_flags,
       x[65] AS extreme_v_count, x[66] AS pca_anomaly_score
FROM (SELECT txn_id, split, list((filled - coalesce(mean, 0)) / coalesce(deviation, 1) ORDER BY input_no) AS x
      FROM filled_inputs
      LEFT JOIN (SELECT input_no, avg(filled) AS mean,
                        if(min(filled) = max(filled), 1, stddev_pop(filled)) AS deviation
                 FROM filled_inputs WHERE split = 'train' GROUP BY ALL) USING (input_no)
      GROUP BY ALL)
