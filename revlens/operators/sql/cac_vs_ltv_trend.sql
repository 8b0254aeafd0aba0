-- Monthly CAC beside three times the month's ARPU.
WITH t AS (
  SELECT dataset_id, strftime(date, '%Y-%m') AS month,
         coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue,
         count(DISTINCT user_id) AS users, coalesce(sum(marketing_cost), 0.0) AS marketing_cost
  FROM activity WHERE date IS NOT NULL GROUP BY ALL)
SELECT dataset_id, month,
       CASE WHEN users <> 0 THEN marketing_cost / users END AS cac,
       3.0 * CASE WHEN users <> 0 THEN revenue / users END AS ltv_est
FROM t
