-- Every row with a user, its first-seen time and whole days since.
WITH u AS (SELECT dataset_id, user_id, min(date) AS first_date FROM activity WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT a.event_id, a.dataset_id, a.user_id, a.date, u.first_date,
       CAST(floor(epoch_us(a.date - u.first_date) / 86400000000.0) AS BIGINT) AS days_since_first
FROM activity a JOIN u ON a.dataset_id = u.dataset_id AND a.user_id = u.user_id
