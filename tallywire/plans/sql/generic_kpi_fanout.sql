-- Stored KPI values under their generic codes (DuckDB).
WITH entries AS (
    SELECT nodename, domain, vendor, technology, datalevel, frequency, slot_ts,
           unnest(map_keys(kpijson)) AS kpi_code, try_cast(unnest(map_values(kpijson)) AS DOUBLE) AS value
    FROM kpi_store
), aliases AS (
    SELECT DISTINCT kpi_code, unnest(generic_codes) AS generic_code FROM kpi_formulas WHERE deleted IS NOT TRUE
)
SELECT entries.* EXCLUDE (value), generic_code, value
FROM entries
JOIN aliases USING (kpi_code)
WHERE isfinite(value) AND upper(trim(generic_code)) NOT IN ('', '-', 'NULL')
