-- Posted payloads that cannot be loaded, with the first reason that applies.
WITH p AS (
  SELECT payload_id, dataset_id, received_at, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM payloads),
s AS (
  SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN j WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$.data') END AS arr
  FROM p),
k AS (
  SELECT *, coalesce(json_type(arr) = 'ARRAY'
                     AND coalesce(list_bool_and(list_transform(json_type(arr, '$[*]'), lambda t: t = 'OBJECT')), true),
                     false) AS shape_ok
  FROM s),
d AS (
  SELECT payload_id, json_extract_string(e, '$.date') AS t
  FROM (SELECT payload_id, unnest(json_extract(arr, '$[*]')) AS e FROM k WHERE shape_ok)
  WHERE json_extract(e, '$.date') IS NOT NULL AND json_type(json_extract(e, '$.date')) <> 'NULL'),
bad AS (
  SELECT DISTINCT payload_id FROM d
  WHERE NOT coalesce(
      (regexp_full_match(t, '\d{4}-\d{2}-\d{2}') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
      OR (regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') AND try_strptime(t, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
      OR (regexp_full_match(t, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}') AND try_strptime(t, '%d.%m.%Y %H:%M') IS NOT NULL)
      OR (regexp_full_match(t, '\d{2}/\d{2}/\d{4}') AND try_strptime(t, '%m/%d/%Y') IS NOT NULL)
      OR (regexp_full_match(t, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') AND try_strptime(t, '%Y/%m/%d %H:%M') IS NOT NULL),
      false))
SELECT payload_id, dataset_id, received_at,
       CASE WHEN body IS NULL THEN 'no_body' WHEN j IS NULL THEN 'invalid_json' WHEN NOT shape_ok THEN 'bad_shape'
            ELSE 'bad_date' END AS reason
FROM k
WHERE body IS NULL OR j IS NULL OR NOT shape_ok OR payload_id IN (SELECT payload_id FROM bad)
