-- MRR as the latest present month's revenue, and ARR.
WITH t AS (SELECT dataset_id, strftime(date, '%Y-%m') AS month,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
           FROM activity WHERE date IS NOT NULL GROUP BY ALL)
SELECT dataset_id, max(month) AS last_month, arg_max(revenue, month) AS mrr, 12.0 * arg_max(revenue, month) AS arr
FROM t GROUP BY dataset_id
