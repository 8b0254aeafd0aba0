-- Channels with the highest and lowest return on spend.
WITH ch AS (SELECT dataset_id, channel, coalesce(sum(marketing_cost), 0.0) AS cost,
                   coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
            FROM activity WHERE channel IS NOT NULL GROUP BY ALL),
k AS (SELECT dataset_id, channel,
             CASE WHEN cost <> 0 THEN (revenue - cost) / cost
                  WHEN revenue > 0 THEN 'Infinity'::DOUBLE WHEN revenue < 0 THEN '-Infinity'::DOUBLE END AS key
      FROM ch),
r AS (SELECT dataset_id, arg_min(channel, (-key, channel)) AS best, arg_min(channel, (key, channel)) AS worst
      FROM k WHERE key IS NOT NULL GROUP BY dataset_id),
ds AS (SELECT DISTINCT dataset_id FROM activity)
SELECT ds.dataset_id, coalesce(best, 'N/A') AS best_channel, coalesce(worst, 'N/A') AS worst_channel
FROM ds LEFT JOIN r USING (dataset_id)
