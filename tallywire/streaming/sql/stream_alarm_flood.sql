-- The floods of each sender in five-minute windows that start at every minute (DuckDB).
WITH placed AS (
    SELECT DISTINCT message_id, upper(trim(sender_host)) AS sender, upper(severity) = 'CLEARED' AS clearing,
           date_trunc('minute', received_at) - to_minutes(unnest(range(5))) AS window_start
    FROM alarm_messages
)
SELECT sender, window_start, count(*) AS message_count, count(*) FILTER (clearing) AS clear_count
FROM placed
WHERE sender NOT IN ('', '-', 'NULL')
GROUP BY sender, window_start
HAVING message_count >= 10
