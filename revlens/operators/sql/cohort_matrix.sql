-- Cohort retention as one row per cohort, ages m0..m6, gaps 0.
WITH d AS (SELECT dataset_id, user_id, date FROM activity WHERE user_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT dataset_id, user_id, min(date) AS first FROM d GROUP BY ALL),
a AS (SELECT DISTINCT d.dataset_id, d.user_id, strftime(c.first, '%Y-%m') AS cohort,
             CAST((year(d.date) * 12 + month(d.date)) - (year(c.first) * 12 + month(c.first)) AS INTEGER) AS period
      FROM d JOIN c USING (dataset_id, user_id)),
s AS (SELECT dataset_id, strftime(first, '%Y-%m') AS cohort, count(*) AS size FROM c GROUP BY ALL),
cell AS (SELECT dataset_id, cohort, period, count(*) AS users FROM a WHERE period BETWEEN 0 AND 6 GROUP BY ALL),
r AS (SELECT dataset_id, cohort, period, round_even(100.0 * users / size, 1) AS retention
      FROM cell JOIN s USING (dataset_id, cohort))
SELECT dataset_id, cohort,
       coalesce(max(retention) FILTER (WHERE period = 0), 0.0) AS m0,
       coalesce(max(retention) FILTER (WHERE period = 1), 0.0) AS m1,
       coalesce(max(retention) FILTER (WHERE period = 2), 0.0) AS m2,
       coalesce(max(retention) FILTER (WHERE period = 3), 0.0) AS m3,
       coalesce(max(retention) FILTER (WHERE period = 4), 0.0) AS m4,
       coalesce(max(retention) FILTER (WHERE period = 5), 0.0) AS m5,
       coalesce(max(retention) FILTER (WHERE period = 6), 0.0) AS m6
FROM r GROUP BY dataset_id, cohort
