-- Rows per device with share, largest first.
WITH t AS (SELECT dataset_id, device, count(*) AS count FROM activity WHERE device IS NOT NULL GROUP BY ALL)
SELECT dataset_id,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY count DESC, device) AS INTEGER) AS position,
       device, count, count / sum(count) OVER (PARTITION BY dataset_id) AS share
FROM t
