-- Every account's rules, newest first per account.
SELECT CAST(row_number() OVER (PARTITION BY owner_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
       id AS rule_id, owner_id, dataset_id, metric, threshold_type, threshold_value, webhook_url, is_active, created_at
FROM alert_rules
