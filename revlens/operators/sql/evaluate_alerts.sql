-- Active alert rules that fire against each watched dataset's KPIs.
WITH a AS (SELECT *, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev,
                  CASE WHEN isnan(session_duration) THEN NULL ELSE session_duration END AS sess FROM activity),
k AS (SELECT dataset_id, count(DISTINCT user_id) AS total_users, coalesce(sum(rev), 0.0) AS total_revenue,
             count(*) FILTER (WHERE rev > 0) AS total_orders,
             avg(sess) AS avg_session_duration, avg(CAST(page_views AS DOUBLE)) AS avg_page_views
      FROM a GROUP BY dataset_id),
pu AS (SELECT dataset_id, user_id, coalesce(sum(rev), 0.0) AS r FROM a WHERE user_id IS NOT NULL GROUP BY ALL),
lt AS (SELECT dataset_id, 2.0 * avg(r) AS ltv, quantile_cont(r, 0.5) AS ltv_p50, quantile_cont(r, 0.9) AS ltv_p90
       FROM pu GROUP BY dataset_id),
ch AS (SELECT dataset_id, channel, count(DISTINCT user_id) AS users, coalesce(sum(marketing_cost), 0.0) AS cost,
              coalesce(sum(rev), 0.0) AS revenue
       FROM a WHERE channel IS NOT NULL GROUP BY ALL),
cac AS (SELECT dataset_id, avg(CASE WHEN users <> 0 THEN cost / users END) AS avg_cac FROM ch GROUP BY dataset_id),
rk AS (SELECT dataset_id, channel,
              CASE WHEN cost <> 0 THEN (revenue - cost) / cost
                   WHEN revenue > 0 THEN 'Infinity'::DOUBLE WHEN revenue < 0 THEN '-Infinity'::DOUBLE END AS key
       FROM ch),
bw AS (SELECT dataset_id, arg_min(channel, (-key, channel)) AS best, arg_min(channel, (key, channel)) AS worst
       FROM rk WHERE key IS NOT NULL GROUP BY dataset_id),
fs AS (SELECT dataset_id, user_id, min(date) AS first_date FROM a WHERE user_id IS NOT NULL GROUP BY ALL),
d30 AS (SELECT f.dataset_id, count(DISTINCT f.user_id) AS active
        FROM a JOIN fs f ON a.dataset_id = f.dataset_id AND a.user_id = f.user_id
        WHERE floor(epoch_us(a.date - f.first_date) / 86400000000.0) = 30 GROUP BY f.dataset_id),
nu AS (SELECT dataset_id, count(*) AS n FROM fs GROUP BY dataset_id),
fc AS (SELECT dataset_id, event_type, count(*) AS users FROM a WHERE event_type IS NOT NULL GROUP BY ALL),
fp AS (SELECT *, coalesce(list_position(['impression','click','visit','add_to_cart','purchase'], event_type), 0) AS pos FROM fc),
ff AS (SELECT *, max(pos) OVER (PARTITION BY dataset_id) > 0 AS funnel FROM fp),
fk AS (SELECT *, row_number() OVER (PARTITION BY dataset_id
                   ORDER BY CASE WHEN funnel THEN pos ELSE 0 END, CASE WHEN funnel THEN 0 ELSE -users END, event_type) AS si
       FROM ff WHERE NOT funnel OR pos > 0),
fe AS (SELECT dataset_id, arg_min(users, si) AS top, arg_max(users, si) AS bottom FROM fk GROUP BY dataset_id),
mt AS (SELECT dataset_id, strftime(date, '%Y-%m') AS month, coalesce(sum(rev), 0.0) AS revenue,
              count(DISTINCT user_id) AS users FROM a WHERE date IS NOT NULL GROUP BY ALL),
mr AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY month DESC) AS rn FROM mt),
g AS (SELECT dataset_id, max(revenue) FILTER (WHERE rn = 1) AS r, max(revenue) FILTER (WHERE rn = 2) AS p,
             max(users) FILTER (WHERE rn = 1) AS u, max(users) FILTER (WHERE rn = 2) AS pu,
             count(*) FILTER (WHERE rn <= 2) AS months FROM mr GROUP BY dataset_id),
ms AS (
SELECT k.dataset_id, k.total_users, k.total_revenue, k.total_orders,
       CASE WHEN k.total_users > 0 THEN k.total_revenue / k.total_users ELSE 0.0 END AS arpu,
       CASE WHEN k.total_orders > 0 THEN k.total_revenue / k.total_orders ELSE 0.0 END AS aov,
       coalesce(cac.avg_cac, 0.0) AS avg_cac, lt.ltv, lt.ltv_p50, lt.ltv_p90,
       CASE WHEN coalesce(cac.avg_cac, 0.0) > 0 THEN lt.ltv / cac.avg_cac ELSE 0.0 END AS ltv_cac_ratio,
       k.avg_session_duration, k.avg_page_views,
       round_even(100.0 * coalesce(d30.active, 0) / nu.n, 1) AS d30_retention,
       coalesce(round_even(100.0 * fe.bottom / fe.top, 2), 0.0) AS overall_conversion,
       coalesce(100.0 * (1.0 - CAST(fe.bottom AS DOUBLE) / fe.top), 0.0) AS drop_off,
       CASE WHEN g.months < 2 THEN 0.0 WHEN g.p <> 0 THEN 100.0 * (g.r - g.p) / g.p END AS revenue_growth,
       CASE WHEN g.months < 2 THEN 0.0 WHEN g.pu <> 0 THEN 100.0 * (g.u - g.pu) / g.pu END AS user_growth,
       CASE WHEN g.months >= 2 AND g.p > 0 THEN 100.0 * (g.r - g.p) / g.p ELSE 0.0 END AS mrr_growth,
       coalesce(bw.best, 'N/A') AS best_channel, coalesce(bw.worst, 'N/A') AS worst_channel
FROM k LEFT JOIN lt USING (dataset_id) LEFT JOIN cac USING (dataset_id) LEFT JOIN d30 USING (dataset_id)
LEFT JOIN nu USING (dataset_id) LEFT JOIN fe USING (dataset_id) LEFT JOIN g USING (dataset_id)
LEFT JOIN bw USING (dataset_id))
, lng AS (SELECT dataset_id, 'total_users' AS metric, CAST(total_users AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'total_revenue' AS metric, CAST(total_revenue AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'total_orders' AS metric, CAST(total_orders AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'arpu' AS metric, CAST(arpu AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'aov' AS metric, CAST(aov AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'avg_cac' AS metric, CAST(avg_cac AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'ltv' AS metric, CAST(ltv AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'ltv_p50' AS metric, CAST(ltv_p50 AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'ltv_p90' AS metric, CAST(ltv_p90 AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'ltv_cac_ratio' AS metric, CAST(ltv_cac_ratio AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'avg_session_duration' AS metric, CAST(avg_session_duration AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'avg_page_views' AS metric, CAST(avg_page_views AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'd30_retention' AS metric, CAST(d30_retention AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'overall_conversion' AS metric, CAST(overall_conversion AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'drop_off' AS metric, CAST(drop_off AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'revenue_growth' AS metric, CAST(revenue_growth AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'user_growth' AS metric, CAST(user_growth AS DOUBLE) AS value FROM ms
UNION ALL SELECT dataset_id, 'mrr_growth' AS metric, CAST(mrr_growth AS DOUBLE) AS value FROM ms),
app AS (SELECT r.id AS rule_id, ms.dataset_id, r.owner_id, r.metric, r.threshold_type, r.threshold_value, r.webhook_url
        FROM alert_rules r JOIN ms ON r.dataset_id IS NULL OR r.dataset_id = ms.dataset_id
        WHERE r.is_active = 1),
v AS (SELECT app.*, app.metric IN ('total_users', 'total_revenue', 'total_orders', 'arpu', 'aov', 'avg_cac', 'ltv', 'ltv_p50', 'ltv_p90', 'ltv_cac_ratio', 'avg_session_duration', 'avg_page_views', 'd30_retention', 'overall_conversion', 'drop_off', 'revenue_growth', 'user_growth', 'mrr_growth') AS metric_known,
             CASE WHEN app.metric IN ('total_users', 'total_revenue', 'total_orders', 'arpu', 'aov', 'avg_cac', 'ltv', 'ltv_p50', 'ltv_p90', 'ltv_cac_ratio', 'avg_session_duration', 'avg_page_views', 'd30_retention', 'overall_conversion', 'drop_off', 'revenue_growth', 'user_growth', 'mrr_growth') THEN lng.value ELSE 0.0 END AS value
      FROM app LEFT JOIN lng ON lng.dataset_id = app.dataset_id AND lng.metric = app.metric)
SELECT rule_id, dataset_id, owner_id, metric, threshold_type, threshold_value, value, metric_known, webhook_url
FROM v
WHERE (threshold_type = 'above' AND value > threshold_value) OR (threshold_type = 'below' AND value < threshold_value)
