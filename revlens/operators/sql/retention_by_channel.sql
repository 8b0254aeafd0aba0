-- Exact-day retention of the users that each channel brought first.
WITH d AS (SELECT * FROM activity WHERE user_id IS NOT NULL AND date IS NOT NULL),
s AS (SELECT dataset_id, user_id, min(date) AS seen FROM d GROUP BY ALL),
t AS (SELECT dataset_id, user_id, channel FROM d WHERE channel IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY dataset_id, user_id ORDER BY date, event_id) = 1),
n AS (SELECT dataset_id, channel, count(*) AS users FROM t GROUP BY ALL),
g AS (SELECT *, unnest([0, 1, 7, 14, 30, 60, 90]) AS day FROM n),
h AS (SELECT dataset_id, t.channel, CAST(floor(epoch_us(d.date - seen) / 86400000000.0) AS BIGINT) AS day,
             count(DISTINCT user_id) AS active
      FROM d JOIN s USING (dataset_id, user_id) JOIN t USING (dataset_id, user_id) GROUP BY ALL)
SELECT dataset_id, channel, CAST(day AS INTEGER) AS day, users,
       round_even(100.0 * coalesce(active, 0) / users, 1) AS retention
FROM g LEFT JOIN h USING (dataset_id, channel, day)
