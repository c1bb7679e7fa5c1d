-- The state of every alarm after all its messages (DuckDB).
WITH messages AS (
    SELECT DISTINCT *, coalesce(upper(severity) = 'CLEARED', false) AS clearing
    FROM alarm_messages
    WHERE event_time IS NOT NULL
)
SELECT message_id AS last_message_id,
       external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology,
       if(clearing, 'CLOSED', 'OPEN') AS alarm_status,
       if(clearing, 'CLEARED', severity) AS severity,
       min(event_time) FILTER (NOT clearing) OVER alarm AS first_raised,
       max(event_time) FILTER (NOT clearing) OVER alarm AS last_raised,
       count(*) FILTER (NOT clearing) OVER alarm AS raise_count,
       count(*) FILTER (clearing) OVER alarm AS clear_count
FROM messages
WINDOW alarm AS (PARTITION BY external_id, alarm_code, subentity, entity_id, entity_name, domain, vendor, technology)
QUALIFY row_number() OVER (alarm ORDER BY event_time DESC, message_id DESC) = 1 AND raise_count > 0
