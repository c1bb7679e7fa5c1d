-- Each series' values in its busiest hour of each day (DuckDB).
WITH loaded AS (
    SELECT *, slot_ts::DATE AS day,
           try_cast(kpijson['1001'] AS DOUBLE) AS link_traffic,
           if(isfinite(link_traffic), link_traffic, try_cast(kpijson['5003'] AS DOUBLE)) AS traffic
    FROM kpi_store
    WHERE frequency = 'PERHOUR'
), busiest AS (
    SELECT *
    FROM loaded
    WHERE isfinite(traffic)
    QUALIFY row_number() OVER (
        PARTITION BY nodename, domain, vendor, technology, datalevel, day ORDER BY traffic DESC, slot_ts) = 1
), entries AS (
    SELECT nodename, domain, vendor, technology, datalevel, frequency, day, unnest(map_keys(kpijson)) AS kpi_code,
           slot_ts AS busy_hour, try_cast(unnest(map_values(kpijson)) AS DOUBLE) AS value
    FROM busiest
)
SELECT * FROM entries WHERE isfinite(value)
