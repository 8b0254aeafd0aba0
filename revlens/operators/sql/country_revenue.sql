-- Revenue per country, largest first.
WITH t AS (SELECT dataset_id, country,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
           FROM activity WHERE country IS NOT NULL GROUP BY ALL)
SELECT dataset_id,
       CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY revenue DESC, country) AS INTEGER) AS position,
       country, revenue
FROM t
