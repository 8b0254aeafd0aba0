-- First and last seen, cohort month and rows per user.
SELECT dataset_id, user_id, min(date) AS first_date, max(date) AS last_date,
       strftime(min(date), '%Y-%m') AS cohort, count(*) AS rows
FROM activity WHERE user_id IS NOT NULL GROUP BY ALL
