-- Revenue per exposed user in the 30 days after first exposure, against control.
WITH u AS (SELECT experiment, variant, dataset_id, user_id, min(exposed_at) AS start FROM exposures GROUP BY ALL),
r AS (SELECT u.experiment, u.variant, u.dataset_id, u.user_id,
             coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS revenue
      FROM u LEFT JOIN activity a ON a.dataset_id = u.dataset_id AND a.user_id = u.user_id
                                 AND a.date >= u.start AND a.date < u.start + INTERVAL 720 HOUR
      GROUP BY ALL),
s AS (SELECT experiment, variant, count(*) AS n, avg(revenue) AS mean, var_pop(revenue) AS var FROM r GROUP BY ALL),
t AS (SELECT b.experiment, b.variant, coalesce(a.n, 0) AS n_a, a.mean AS mean_a, b.n AS n_b, b.mean AS mean_b,
             sqrt(a.var / a.n + b.var / b.n) AS error
      FROM s b LEFT JOIN s a ON a.experiment = b.experiment AND a.variant = 'control' WHERE b.variant <> 'control'),
z AS (SELECT *, CASE WHEN error = 0 THEN 0.0 ELSE (mean_b - mean_a) / error END AS z FROM t)
SELECT experiment, variant, n_a, mean_a, n_b, mean_b, z, coalesce(abs(z) > 1.96, false) AS is_significant,
       CASE WHEN mean_a = 0 THEN 0.0 ELSE 100 * (mean_b - mean_a) / mean_a END AS uplift
FROM z
