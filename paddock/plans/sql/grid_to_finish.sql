SELECT DISTINCT ON (result_id) result_id, race_id, driver_id, grid, position, grid - position AS places_gained
FROM results WHERE position IS NOT NULL AND grid <> 0
