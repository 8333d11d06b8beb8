-- One row per payment and model input, numbered from 1 in model order, with gaps filled by train medians.
-- uses: build_feature_table
SELECT txn_id, split, input_no, value IS NULL AS was_missing,
       coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY input_no), 0) AS filled
FROM (SELECT txn_id, split, unnest(range(1, 67)) AS input_no,
             unnest([time_sec] || signals
                    || [amount, log_amount, is_high_amount, is_very_high_amount, is_micro_amount]
                    || [hour_proxy, is_night_proxy] || extreme_flags || [extreme_v_count, pca_anomaly_score]) AS value
      FROM build_feature_table)
