-- LTV, per-user revenue percentiles, average channel CAC and LTV/CAC.
WITH u AS (SELECT dataset_id, user_id,
                  coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS rev
           FROM activity WHERE user_id IS NOT NULL GROUP BY dataset_id, user_id),
l AS (SELECT dataset_id, 2.0 * avg(rev) AS ltv, quantile_cont(rev, 0.5) AS ltv_p50,
             quantile_cont(rev, 0.9) AS ltv_p90 FROM u GROUP BY dataset_id),
ch AS (SELECT dataset_id, channel, count(DISTINCT user_id) AS users, coalesce(sum(marketing_cost), 0.0) AS cost
       FROM activity WHERE channel IS NOT NULL GROUP BY dataset_id, channel),
c AS (SELECT dataset_id, coalesce(avg(CASE WHEN users <> 0 THEN cost / users END), 0.0) AS avg_cac
      FROM ch GROUP BY dataset_id)
SELECT l.dataset_id, ltv, ltv_p50, ltv_p90, coalesce(avg_cac, 0.0) AS avg_cac,
       CASE WHEN coalesce(avg_cac, 0.0) > 0 THEN ltv / avg_cac ELSE 0.0 END AS ltv_cac_ratio
FROM l LEFT JOIN c USING (dataset_id)
