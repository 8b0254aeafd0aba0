-- Session duration in 30 equal-width bins between min and max.
WITH v AS (SELECT dataset_id, session_duration AS x FROM activity
           WHERE session_duration IS NOT NULL AND NOT isnan(session_duration)),
b AS (SELECT dataset_id, min(x) AS lo, (max(x) - min(x)) / 30.0 AS w FROM v GROUP BY dataset_id),
j AS (SELECT v.dataset_id, lo, w,
             CAST(CASE WHEN w > 0 THEN least(floor((x - lo) / w) + 1, 30) ELSE 1 END AS INTEGER) AS bin
      FROM v JOIN b USING (dataset_id))
SELECT dataset_id, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS count
FROM j GROUP BY dataset_id, bin, lo, w
