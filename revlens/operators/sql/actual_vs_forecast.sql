-- Monthly actuals followed by the forecast months.
WITH t AS (SELECT dataset_id, strftime(date, '%Y-%m') AS month,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
           FROM activity WHERE date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY month DESC) AS rn FROM t),
b AS (SELECT dataset_id, avg(revenue) AS base FROM r WHERE rn <= 3 GROUP BY dataset_id HAVING count(*) >= 3),
f AS (SELECT * FROM (VALUES (1, 1.05), (2, 1.10), (3, 1.15)) v(horizon, factor)),
rows_ AS (SELECT dataset_id, month, revenue, false AS is_forecast, 0 AS horizon FROM t
          UNION ALL
          SELECT dataset_id, 'Forecast ' || horizon || 'M', round_even(base * CAST(factor AS DOUBLE), 2), true, horizon
          FROM b, f)
SELECT dataset_id,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY is_forecast, horizon, month) AS INTEGER) AS position,
       month, revenue, is_forecast
FROM rows_
