-- Every element's root, depth and nearest hub, by walking its parents one at a time (DuckDB).
WITH RECURSIVE chain AS (
    SELECT element_id, element_id AS reached, parent_id, ne_type, 0 AS steps, [element_id] AS visited
    FROM network_elements
    UNION ALL
    SELECT c.element_id, p.element_id, p.parent_id, p.ne_type, c.steps + 1, list_append(c.visited, p.element_id)
    FROM chain c
    JOIN network_elements p ON p.element_id = c.parent_id AND NOT list_contains(c.visited, p.element_id)
), walked AS (
    SELECT element_id,
           arg_max(reached, steps) AS last_reached,
           max(steps) AS longest,
           coalesce(bool_or(list_contains(visited, parent_id)), false) AS in_loop,
           arg_min(reached, steps) FILTER (ne_type = 'HUB' AND steps > 0) AS hub_id
    FROM chain
    GROUP BY element_id
)
SELECT element_id, if(in_loop, NULL, last_reached) AS root_id, if(in_loop, NULL, longest) AS depth, in_loop, hub_id
FROM walked
