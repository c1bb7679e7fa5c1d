-- Lake entities and inventory names side by side (DuckDB).
WITH mentions AS (
    SELECT upper(trim(interface_name)) AS entity, 'lake' AS kind, NULL AS element_id
    FROM counter_lake
    WHERE strftime(try_strptime(slot_key, '%Y%m%d%H%M'), '%Y%m%d%H%M') = slot_key
    UNION ALL
    SELECT upper(trim(pm_ems_id)), if(deleted, 'deleted', 'live'), element_id
    FROM network_elements
), counted AS (
    SELECT entity,
           count(*) FILTER (kind = 'lake') AS lake_rows,
           count(*) FILTER (kind = 'live') AS live_count,
           count(*) FILTER (kind = 'deleted') AS deleted_count,
           min(element_id) FILTER (kind = 'live') AS element_id
    FROM mentions
    WHERE entity NOT IN ('', '-', 'NULL')
    GROUP BY entity
)
SELECT entity,
       CASE WHEN lake_rows = 0 THEN 'SILENT' WHEN live_count = 1 THEN 'MATCHED' WHEN live_count > 1 THEN 'AMBIGUOUS'
            WHEN deleted_count > 0 THEN 'DELETED' ELSE 'UNKNOWN' END AS status,
       lake_rows, live_count, deleted_count, element_id
FROM counted
WHERE lake_rows + live_count > 0
