-- Recency, frequency and monetary value per user.
WITH l AS (SELECT dataset_id, max(date) AS latest FROM activity GROUP BY dataset_id),
u AS (SELECT dataset_id, user_id, max(date) AS last_date,
             count(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END) AS frequency,
             coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS monetary
      FROM activity WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT u.dataset_id, u.user_id,
       CAST(floor(epoch_us(l.latest - u.last_date) / 86400000000.0) AS BIGINT) AS recency, frequency, monetary
FROM u JOIN l USING (dataset_id)
