-- Features of accepted lines under the history's cutoffs.
-- uses: checked_lines, amount_cutoffs, tail_cutoffs
SELECT file_name, line_no, ln(if(amount > -1, 1 + amount, NULL)) AS log_amount,
       if(amount > amount_high, 1, 0) AS is_high_amount,
       if(amount > amount_very_high, 1, 0) AS is_very_high_amount,
       if(amount < amount_micro, 1, 0) AS is_micro_amount,
       if(list_contains(names, 'Time'), hour, 0) AS hour_proxy,
       if(hour = 23 OR hour <= 4, 1, 0) AS is_night_proxy,
       len([i FOR i IN range(1, 29) IF abs(signals[i]) > tails[i]])::INT AS extreme_v_count,
       if(list_has_any(names, ['V' || i FOR i IN range(1, 29)]),
          list_avg([abs(signal) FOR signal IN signals]), 0) AS pca_anomaly_score
FROM (SELECT *, ((floor(numbers[1] / 3600)::BIGINT % 24 + 24) % 24)::INT AS hour,
             numbers[2:29] AS signals, numbers[30] AS amount
      FROM checked_lines WHERE verdict = 'accepted'),
     amount_cutoffs,
     (SELECT list(cutoff ORDER BY feature[2:]::INT) AS tails FROM tail_cutoffs)
