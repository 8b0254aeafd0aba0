-- Cohorts by Monday week of first activity, for every age in weeks.
WITH w AS (SELECT DISTINCT dataset_id, user_id, CAST(date_trunc('week', date) AS DATE) AS week
           FROM activity WHERE user_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT dataset_id, user_id, min(week) AS cohort FROM w GROUP BY ALL),
s AS (SELECT dataset_id, cohort, count(*) AS size FROM c GROUP BY ALL),
p AS (SELECT dataset_id, cohort, CAST((week - cohort) // 7 AS INTEGER) AS period, count(*) AS users
      FROM w JOIN c USING (dataset_id, user_id) GROUP BY ALL)
SELECT dataset_id, cohort, period, users, size, round_even(100.0 * users / size, 1) AS retention
FROM p JOIN s USING (dataset_id, cohort)
