-- Mean session duration and page views per row.
SELECT dataset_id,
       avg(CASE WHEN isnan(session_duration) THEN NULL ELSE session_duration END) AS avg_session_duration,
       avg(CAST(page_views AS DOUBLE)) AS avg_page_views
FROM activity GROUP BY dataset_id
