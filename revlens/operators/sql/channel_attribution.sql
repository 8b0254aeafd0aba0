-- Order revenue by first touch and split over all touches, pairing every order with its touches.
WITH r AS (SELECT *, row_number() OVER () AS rid, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS rev FROM activity),
p AS (SELECT o.dataset_id, o.rev, t.channel,
             count(*) OVER (PARTITION BY o.rid) AS n,
             row_number() OVER (PARTITION BY o.rid ORDER BY t.date, t.event_id) AS pos
      FROM r o JOIN r t ON o.dataset_id = t.dataset_id AND o.user_id = t.user_id AND t.date <= o.date
      WHERE o.rev > 0 AND t.channel IS NOT NULL),
l AS (SELECT dataset_id, channel, sum(CASE WHEN pos = 1 THEN rev ELSE 0 END) AS first_touch, sum(rev / n) AS linear
      FROM p GROUP BY ALL),
c AS (SELECT dataset_id, channel, coalesce(sum(CASE WHEN isnan(marketing_cost) THEN NULL ELSE marketing_cost END), 0.0) AS cost
      FROM activity WHERE channel IS NOT NULL GROUP BY ALL)
SELECT dataset_id, channel, coalesce(first_touch, 0.0) AS first_touch_revenue, coalesce(linear, 0.0) AS linear_revenue,
       cost AS marketing_cost, CASE WHEN cost <> 0 THEN (coalesce(linear, 0.0) - cost) / cost END AS linear_roi
FROM c LEFT JOIN l USING (dataset_id, channel)
