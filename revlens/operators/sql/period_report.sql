-- Revenue, distinct users and spend per month, Monday-week and day.
WITH a AS (SELECT dataset_id, user_id, marketing_cost,
                  CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev, date
           FROM activity WHERE date IS NOT NULL),
l AS (SELECT dataset_id, user_id, marketing_cost, rev, 'monthly' AS period_type, strftime(date, '%Y-%m') AS period FROM a
      UNION ALL SELECT dataset_id, user_id, marketing_cost, rev, 'weekly', strftime(date, '%Y-W%W') FROM a
      UNION ALL SELECT dataset_id, user_id, marketing_cost, rev, 'daily', strftime(date, '%Y-%m-%d') FROM a),
g AS (SELECT dataset_id, period_type, period, coalesce(sum(rev), 0.0) AS revenue,
             CAST(count(DISTINCT user_id) AS DOUBLE) AS users, coalesce(sum(marketing_cost), 0.0) AS cost
      FROM l GROUP BY ALL)
SELECT dataset_id, period_type, 'revenue' AS metric, period, revenue AS value FROM g
UNION ALL SELECT dataset_id, period_type, 'user_id', period, users FROM g
UNION ALL SELECT dataset_id, period_type, 'marketing_cost', period, cost FROM g
