-- The episodes of every alarm key, from the message log (DuckDB).
WITH events AS (
    SELECT DISTINCT message_id, event_time, coalesce(upper(severity) <> 'CLEARED', true) AS raising,
           struct_pack(external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology) AS alarm
    FROM alarm_messages
    WHERE event_time IS NOT NULL
), marked AS (
    SELECT *, raising AND NOT lag(raising, 1, false) OVER (PARTITION BY alarm ORDER BY event_time, message_id) AS opens
    FROM events
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY alarm ORDER BY event_time, message_id)::INT AS episode_no
    FROM marked
), episodes AS (
    SELECT alarm, episode_no,
           min(message_id) FILTER (opens) AS first_message_id,
           min(event_time) AS open_time,
           max(event_time) FILTER (raising) AS change_time,
           min(event_time) FILTER (NOT raising) AS closure_time,
           count(*) FILTER (raising) AS occurrence
    FROM numbered
    WHERE episode_no > 0
    GROUP BY alarm, episode_no
)
SELECT first_message_id, unnest(alarm), episode_no, open_time, change_time, closure_time, occurrence,
       if(closure_time IS NULL, 'OPEN', 'CLOSED') AS alarm_status
FROM episodes
