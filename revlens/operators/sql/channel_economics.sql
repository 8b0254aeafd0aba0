-- Reach, spend, revenue, CAC and ROI per dataset and channel.
WITH a AS (SELECT dataset_id, channel, user_id, marketing_cost,
                  CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev
           FROM activity WHERE channel IS NOT NULL),
t AS (SELECT dataset_id, channel, count(DISTINCT user_id) AS users,
             coalesce(sum(marketing_cost), 0.0) AS marketing_cost, coalesce(sum(rev), 0.0) AS revenue
      FROM a GROUP BY dataset_id, channel)
SELECT dataset_id, channel, users, marketing_cost, revenue,
       CASE WHEN users <> 0 THEN marketing_cost / users END AS cac,
       CASE WHEN marketing_cost <> 0 THEN (revenue - marketing_cost) / marketing_cost END AS roi
FROM t
