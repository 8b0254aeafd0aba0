-- The default ad-hoc spec: revenue summed per channel, per dataset.
SELECT dataset_id, channel AS group_value,
       coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0.0) AS value
FROM activity WHERE channel IS NOT NULL GROUP BY ALL
