-- Daily revenue with weekday, month, previous-day revenue and trailing mean.
WITH d AS (SELECT dataset_id, CAST(date AS DATE) AS day,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
           FROM activity WHERE date IS NOT NULL GROUP BY ALL)
SELECT dataset_id, day, revenue, CAST(isodow(day) - 1 AS INTEGER) AS dow, CAST(month(day) AS INTEGER) AS month,
       coalesce(lag(revenue) OVER w, avg(revenue) OVER (PARTITION BY dataset_id)) AS revenue_lag1,
       avg(revenue) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_rolling7
FROM d WINDOW w AS (PARTITION BY dataset_id ORDER BY day)
