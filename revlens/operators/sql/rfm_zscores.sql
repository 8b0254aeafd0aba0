-- Standardised RFM features of users with a dated row.
WITH l AS (SELECT dataset_id, max(date) AS latest FROM activity GROUP BY dataset_id),
u AS (SELECT dataset_id, user_id, max(date) AS last_date,
             count(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END) AS frequency,
             coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS monetary
      FROM activity WHERE user_id IS NOT NULL GROUP BY ALL),
f AS (SELECT u.dataset_id, u.user_id,
             CAST(floor(epoch_us(l.latest - u.last_date) / 86400000000.0) AS DOUBLE) AS r,
             CAST(frequency AS DOUBLE) AS f, monetary AS m
      FROM u JOIN l USING (dataset_id) WHERE u.last_date IS NOT NULL),
s AS (SELECT dataset_id, avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
             avg(m) AS mm, stddev_pop(m) AS sm FROM f GROUP BY dataset_id)
SELECT dataset_id, user_id,
       CASE WHEN sr > 0 THEN (r - mr) / sr ELSE 0.0 END AS z_recency,
       CASE WHEN sf > 0 THEN (f - mf) / sf ELSE 0.0 END AS z_frequency,
       CASE WHEN sm > 0 THEN (m - mm) / sm ELSE 0.0 END AS z_monetary
FROM f JOIN s USING (dataset_id)
