-- Repeats of an earlier submission with the first event id of that submission.
WITH g AS (
    SELECT event_id,
           min(event_id) OVER (PARTITION BY user_id, event_type, sku, quantity, event_time, source_id) AS original_event_id
    FROM cart_events
)
SELECT event_id, original_event_id FROM g WHERE event_id > original_event_id
