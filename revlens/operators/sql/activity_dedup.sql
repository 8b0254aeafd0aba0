-- Activity rows without re-sent copies: one row per event_id.
SELECT DISTINCT ON (event_id) event_id, dataset_id, date, user_id, revenue, channel, event_type, marketing_cost,
       subscription, session_duration, page_views, device, country, received_at
FROM activity
