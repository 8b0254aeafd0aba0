-- Revenue per subscription plan with share.
WITH t AS (SELECT dataset_id, subscription,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
           FROM activity WHERE subscription IS NOT NULL GROUP BY ALL)
SELECT dataset_id, subscription, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY dataset_id) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY dataset_id) END AS share
FROM t
