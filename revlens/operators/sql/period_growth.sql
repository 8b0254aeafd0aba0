-- Growth between the two latest present months.
WITH t AS (SELECT dataset_id, strftime(date, '%Y-%m') AS month,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue,
                  count(DISTINCT user_id) AS users
           FROM activity WHERE date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY month DESC) AS rn FROM t),
g AS (SELECT dataset_id, max(month) FILTER (WHERE rn = 1) AS last_month,
             max(revenue) FILTER (WHERE rn = 1) AS r, max(revenue) FILTER (WHERE rn = 2) AS p,
             max(users) FILTER (WHERE rn = 1) AS u, max(users) FILTER (WHERE rn = 2) AS pu,
             count(*) FILTER (WHERE rn <= 2) AS months
      FROM r GROUP BY dataset_id)
SELECT dataset_id, last_month,
       CASE WHEN coalesce(months, 0) < 2 THEN 0.0 WHEN p <> 0 THEN 100.0 * (r - p) / p END AS revenue_growth,
       CASE WHEN coalesce(months, 0) < 2 THEN 0.0 WHEN pu <> 0 THEN 100.0 * (u - pu) / pu END AS user_growth,
       CASE WHEN months >= 2 AND p > 0 THEN 100.0 * (r - p) / p ELSE 0.0 END AS mrr_growth
FROM (SELECT DISTINCT dataset_id FROM activity) LEFT JOIN g USING (dataset_id)
