-- Alarm traffic per five-minute window (DuckDB).
WITH counts AS (
    SELECT upper(trim(sender_host)) AS sender,
           time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
           count(DISTINCT message_id) AS messages
    FROM alarm_messages
    WHERE sender NOT IN ('', '-', 'NULL')
    GROUP BY ALL
)
SELECT window_start,
       count(*) AS sender_count,
       sum(messages)::BIGINT AS message_count,
       min(messages) AS min_count,
       max(messages) AS max_count,
       count(*) FILTER (messages >= 10) AS flood_count,
       coalesce(string_agg(sender, ',' ORDER BY sender) FILTER (messages >= 10), '') AS flood_senders
FROM counts
GROUP BY window_start
