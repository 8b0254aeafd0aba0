-- Two-proportion z-test of each experiment arm against control.
WITH u AS (SELECT experiment, variant, user_id, max(CAST(coalesce(converted, false) AS INTEGER)) AS conv
           FROM exposures GROUP BY ALL),
arm AS (SELECT experiment, variant, count(*) AS n, sum(conv) AS conv FROM u GROUP BY ALL),
j AS (SELECT b.experiment, b.variant, coalesce(a.n, 0) AS n_a, coalesce(a.conv, 0) AS conv_a, b.n AS n_b, b.conv AS conv_b,
             CASE WHEN a.n > 0 THEN CAST(a.conv AS DOUBLE) / a.n END AS p_a,
             CASE WHEN b.n > 0 THEN CAST(b.conv AS DOUBLE) / b.n END AS p_b
      FROM arm b LEFT JOIN arm a ON a.experiment = b.experiment AND a.variant = 'control'
      WHERE b.variant <> 'control'),
s AS (SELECT *, sqrt(p_a * (1 - p_a) / n_a + p_b * (1 - p_b) / n_b) AS se FROM j),
z AS (SELECT *, CASE WHEN se = 0 THEN 0.0 ELSE (p_b - p_a) / se END AS z FROM s)
SELECT experiment, variant, CAST(n_a AS BIGINT) AS n_a, CAST(conv_a AS BIGINT) AS conv_a, n_b,
       CAST(conv_b AS BIGINT) AS conv_b, p_a, p_b, z, 1.96 AS z_critical,
       coalesce(abs(z) > 1.96, false) AS is_significant,
       CASE WHEN p_a IS NULL OR p_b IS NULL THEN NULL WHEN p_a = 0 THEN 0.0 ELSE 100.0 * (p_b - p_a) / p_a END AS uplift
FROM z
