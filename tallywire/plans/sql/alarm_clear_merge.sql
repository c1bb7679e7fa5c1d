-- The alarm table after each open alarm has met its first valid clear message (DuckDB).
WITH closers AS (
    SELECT a.alarm_id, m.message_id, m.event_time, m.additional_detail
    FROM alarms a
    JOIN alarm_messages m
      ON a.external_id IS NOT DISTINCT FROM m.external_id
     AND a.alarm_code IS NOT DISTINCT FROM m.alarm_code
     AND a.subentity IS NOT DISTINCT FROM m.subentity
     AND a.entity_id IS NOT DISTINCT FROM m.entity_id
     AND a.entity_name IS NOT DISTINCT FROM m.entity_name
    WHERE a.alarm_status = 'OPEN' AND upper(m.severity) = 'CLEARED' AND m.event_time >= a.open_time
    QUALIFY row_number() OVER (PARTITION BY a.alarm_id ORDER BY m.event_time, m.message_id) = 1
)
SELECT alarm_id,
       if(c.message_id IS NULL, a.alarm_status, 'CLOSED') AS alarm_status,
       if(c.message_id IS NULL, a.severity, 'CLEARED') AS severity,
       a.open_time,
       coalesce(c.event_time, a.closure_time) AS closure_time,
       if(c.message_id IS NULL, a.additional_detail, c.additional_detail) AS additional_detail,
       c.message_id AS closed_by
FROM alarms a
LEFT JOIN closers c USING (alarm_id)
