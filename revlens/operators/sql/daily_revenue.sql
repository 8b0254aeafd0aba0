-- Revenue per calendar day with rows.
SELECT dataset_id, CAST(date AS DATE) AS day,
       coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
FROM activity WHERE date IS NOT NULL GROUP BY ALL
