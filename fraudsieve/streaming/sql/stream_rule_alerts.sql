-- Live payments on which a rule fires.
-- uses: all_screened
SELECT txn_id, amount, hour_proxy, extreme_v_count, COLUMNS('^rule_')
FROM all_screened
WHERE split IS NULL AND rules_alert = 1
