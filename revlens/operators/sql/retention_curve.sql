-- Exact-day retention at days 0, 1, 7, 14, 30, 60, 90.
WITH u AS (SELECT dataset_id, user_id, min(date) AS first_date FROM activity WHERE user_id IS NOT NULL GROUP BY ALL),
n AS (SELECT dataset_id, count(*) AS all_users FROM u GROUP BY dataset_id),
o AS (SELECT DISTINCT a.dataset_id, a.user_id,
             CAST(floor(epoch_us(a.date - u.first_date) / 86400000000.0) AS BIGINT) AS day
      FROM activity a JOIN u ON a.dataset_id = u.dataset_id AND a.user_id = u.user_id
      WHERE a.date IS NOT NULL),
h AS (SELECT dataset_id, day, count(*) AS active FROM o WHERE day IN (0, 1, 7, 14, 30, 60, 90) GROUP BY ALL),
g AS (SELECT dataset_id, all_users, unnest([0, 1, 7, 14, 30, 60, 90]) AS day FROM n)
SELECT g.dataset_id, CAST(g.day AS INTEGER) AS day,
       round_even(100.0 * coalesce(h.active, 0) / g.all_users, 1) AS retention
FROM g LEFT JOIN h ON g.dataset_id = h.dataset_id AND g.day = h.day
