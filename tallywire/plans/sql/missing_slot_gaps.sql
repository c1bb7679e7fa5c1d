-- The runs of unfilled slots inside each series (DuckDB).
WITH entries AS (
    SELECT *, try_cast(unnest(map_values(kpijson)) AS DOUBLE) AS value,
           CASE frequency WHEN '5 MIN' THEN 300 WHEN 'PERHOUR' THEN 3600 WHEN 'PERDAY' THEN 86400 ELSE 900 END AS length
    FROM kpi_store
), filled AS (
    SELECT DISTINCT nodename, domain, vendor, technology, datalevel, frequency, length,
           floor(epoch(slot_ts) / length)::BIGINT AS slot
    FROM entries
    WHERE isfinite(value)
), linked AS (
    SELECT *, lag(slot) OVER (
        PARTITION BY nodename, domain, vendor, technology, datalevel, frequency ORDER BY slot) AS previous
    FROM filled
)
SELECT nodename, domain, vendor, technology, datalevel, frequency,
       to_timestamp((previous + 1) * length) AS gap_start,
       to_timestamp((slot - 1) * length) AS gap_end,
       slot - previous - 1 AS missing_slots
FROM linked
WHERE slot - previous > 1
