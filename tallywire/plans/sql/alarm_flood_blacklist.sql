-- The senders with at least ten messages in a five-minute window (DuckDB).
WITH floods AS (
    SELECT upper(trim(sender_host)) AS sender,
           time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
           count(DISTINCT message_id) AS messages
    FROM alarm_messages
    WHERE sender NOT IN ('', '-', 'NULL')
    GROUP BY ALL
    HAVING messages >= 10
)
SELECT sender,
       min(window_start) + INTERVAL 5 MINUTE AS blacklist_time,
       arg_min(messages, window_start) AS first_count,
       max(messages) AS peak_count,
       count(*) AS flood_windows,
       'BLACKLISTED' AS status
FROM floods
GROUP BY sender
