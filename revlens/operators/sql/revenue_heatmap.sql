-- Revenue by weekday and hour over the occurring weekdays x hours.
WITH r AS (SELECT dataset_id, CAST(isodow(date) - 1 AS INTEGER) AS dow_index, CAST(hour(date) AS INTEGER) AS hour,
                  CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev
           FROM activity WHERE date IS NOT NULL),
cells AS (SELECT dataset_id, dow_index, hour, coalesce(sum(rev), 0.0) AS revenue FROM r GROUP BY ALL),
d AS (SELECT DISTINCT dataset_id, dow_index FROM cells),
h AS (SELECT DISTINCT dataset_id, hour FROM cells)
SELECT d.dataset_id, d.dow_index,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d.dow_index + 1] AS dow,
       h.hour, coalesce(c.revenue, 0.0) AS revenue
FROM d JOIN h ON d.dataset_id = h.dataset_id
LEFT JOIN cells c ON c.dataset_id = d.dataset_id AND c.dow_index = d.dow_index AND c.hour = h.hour
