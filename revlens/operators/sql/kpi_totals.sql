-- Headline totals per dataset.
WITH a AS (SELECT dataset_id, user_id, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev FROM activity),
t AS (
  SELECT dataset_id, count(DISTINCT user_id) AS total_users, coalesce(sum(rev), 0.0) AS total_revenue,
         count(*) FILTER (WHERE rev > 0) AS total_orders
  FROM a GROUP BY dataset_id)
SELECT dataset_id, total_users, total_revenue, total_orders,
       CASE WHEN total_users > 0 THEN total_revenue / total_users ELSE 0.0 END AS arpu,
       CASE WHEN total_orders > 0 THEN total_revenue / total_orders ELSE 0.0 END AS aov
FROM t
