-- First and last funnel rows, overall conversion and drop-off.
WITH c AS (SELECT dataset_id, event_type, count(*) AS users FROM activity WHERE event_type IS NOT NULL GROUP BY ALL),
p AS (SELECT *, coalesce(list_position(['impression','click','visit','add_to_cart','purchase'], event_type), 0) AS pos FROM c),
f AS (SELECT *, max(pos) OVER (PARTITION BY dataset_id) > 0 AS funnel FROM p),
k AS (SELECT *, row_number() OVER (PARTITION BY dataset_id
                   ORDER BY CASE WHEN funnel THEN pos ELSE 0 END, CASE WHEN funnel THEN 0 ELSE -users END, event_type)
                 AS step_index
      FROM f WHERE NOT funnel OR pos > 0),
e AS (SELECT dataset_id, arg_min(upper(event_type), step_index) AS top_step, arg_min(users, step_index) AS top,
             arg_max(upper(event_type), step_index) AS bottom_step, arg_max(users, step_index) AS bottom
      FROM k GROUP BY dataset_id)
SELECT dataset_id, top_step, top, bottom_step, bottom,
       round_even(100.0 * bottom / top, 2) AS overall_conversion,
       100.0 * (1.0 - CAST(bottom AS DOUBLE) / top) AS drop_off
FROM e
