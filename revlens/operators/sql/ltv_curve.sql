-- Per-user revenue at every fifth percentile.
WITH u AS (SELECT dataset_id, user_id,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS rev
           FROM activity WHERE user_id IS NOT NULL GROUP BY ALL),
q AS (SELECT dataset_id, quantile_cont(rev, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5,
                                           0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]) AS qs
      FROM u GROUP BY dataset_id)
SELECT dataset_id, CAST((i - 1) * 5 AS INTEGER) AS percentile, qs[i] AS ltv
FROM q, range(1, 22) t(i)
