WITH q AS (SELECT race_id, driver_id, min(position) AS qualifying_position FROM qualifying GROUP BY ALL),
g AS (SELECT race_id, driver_id, min(grid) AS grid FROM results GROUP BY ALL)
SELECT q.race_id, q.driver_id, q.qualifying_position, g.grid, g.grid = 0 AS pit_lane_start,
       CASE WHEN g.grid > 0 THEN g.grid - q.qualifying_position END AS places_lost
FROM q LEFT JOIN g ON q.race_id = g.race_id AND q.driver_id = g.driver_id
