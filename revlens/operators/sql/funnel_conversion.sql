-- Funnel rows per step with conversion and share of the first step.
WITH c AS (SELECT dataset_id, event_type, count(*) AS users FROM activity WHERE event_type IS NOT NULL GROUP BY ALL),
p AS (SELECT *, coalesce(list_position(['impression','click','visit','add_to_cart','purchase'], event_type), 0) AS pos FROM c),
f AS (SELECT *, max(pos) OVER (PARTITION BY dataset_id) > 0 AS funnel FROM p),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id
                   ORDER BY CASE WHEN funnel THEN pos ELSE 0 END, CASE WHEN funnel THEN 0 ELSE -users END, event_type)
                 AS INTEGER) AS step_index
      FROM f WHERE NOT funnel OR pos > 0)
SELECT dataset_id, step_index, upper(event_type) AS step, users,
       CASE WHEN funnel AND lag(users) OVER w IS NOT NULL
            THEN round_even(100.0 * users / lag(users) OVER w, 1) ELSE 100.0 END AS conversion,
       100.0 * users / first_value(users) OVER w AS pct_of_first
FROM k WINDOW w AS (PARTITION BY dataset_id ORDER BY step_index)
