-- Activity rows decoded from each shared snapshot's column-oriented JSON frame.
WITH s AS (SELECT snapshot_id, dataset_id, CAST(data_json AS JSON) AS j, CAST(white_label AS JSON) AS w FROM snapshots),
c AS (SELECT snapshot_id, dataset_id, j, w, unnest(json_keys(j)) AS col FROM s),
i AS (SELECT DISTINCT snapshot_id, dataset_id, j, w,
             unnest(json_keys(json_extract(j, '$."' || col || '"'))) AS idx FROM c)
SELECT snapshot_id, dataset_id, CAST(idx AS BIGINT) AS row_index,
       epoch_ms(CAST(json_extract(j, '$.date."' || idx || '"') AS BIGINT)) AS date,
       json_extract_string(j, '$.user_id."' || idx || '"') AS user_id,
       CAST(json_extract(j, '$.revenue."' || idx || '"') AS DOUBLE) AS revenue,
       json_extract_string(j, '$.channel."' || idx || '"') AS channel,
       json_extract_string(j, '$.event_type."' || idx || '"') AS event_type,
       CAST(json_extract(j, '$.marketing_cost."' || idx || '"') AS DOUBLE) AS marketing_cost,
       json_extract_string(j, '$.device."' || idx || '"') AS device,
       json_extract_string(j, '$.country."' || idx || '"') AS country,
       json_extract_string(w, '$.company_name') AS company_name,
       json_extract_string(w, '$.logo_text') AS logo_text
FROM i
