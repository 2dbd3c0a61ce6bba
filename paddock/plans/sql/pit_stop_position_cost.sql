-- Places lost across each distinct stop: recorded position on the lap after minus the lap before.
WITH s AS (SELECT DISTINCT ON (race_id, driver_id, stop) race_id, driver_id, stop, lap, milliseconds FROM pit_stops),
l AS (SELECT DISTINCT ON (race_id, driver_id, lap) race_id, driver_id, lap, position FROM lap_times WHERE position IS NOT NULL)
SELECT s.race_id, s.driver_id, s.stop, s.lap, s.milliseconds, b.position AS position_before, a.position AS position_after,
       a.position - b.position AS places_lost
FROM s
LEFT JOIN l b ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lap = s.lap - 1
LEFT JOIN l a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.lap + 1
