-- Revenue per channel, ranked ascending.
WITH t AS (SELECT dataset_id, channel,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
           FROM activity WHERE channel IS NOT NULL GROUP BY dataset_id, channel)
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY revenue, channel) AS INTEGER) AS position,
       channel, revenue
FROM t
