-- Three-month forecast from the mean of the latest three present months.
WITH t AS (SELECT dataset_id, strftime(date, '%Y-%m') AS month,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
           FROM activity WHERE date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY month DESC) AS rn FROM t),
b AS (SELECT dataset_id, avg(revenue) AS base FROM r WHERE rn <= 3 GROUP BY dataset_id HAVING count(*) >= 3),
f AS (SELECT * FROM (VALUES (1, 1.05), (2, 1.10), (3, 1.15)) v(horizon, factor))
SELECT dataset_id, CAST(horizon AS INTEGER) AS horizon, 'Forecast ' || horizon || 'M' AS month,
       round_even(base * CAST(factor AS DOUBLE), 2) AS revenue, 'forecast' AS type
FROM b, f
