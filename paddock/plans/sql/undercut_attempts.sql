WITH s AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops),
p AS (SELECT race_id, driver_id, lap, any_value(position) AS position FROM lap_times WHERE position IS NOT NULL GROUP BY ALL),
rivals AS (
    SELECT s.race_id, s.driver_id, s.lap AS stop_lap, min(r.driver_id) AS rival_driver_id
    FROM s JOIN p o ON o.race_id = s.race_id AND o.driver_id = s.driver_id AND o.lap = s.lap - 1
    JOIN p r ON r.race_id = s.race_id AND r.lap = s.lap - 1 AND r.position = o.position - 1
    GROUP BY ALL),
attempts AS (
    SELECT rivals.*, (SELECT min(s.lap) FROM s WHERE s.race_id = rivals.race_id AND s.driver_id = rival_driver_id
                                                 AND s.lap >= stop_lap) AS rival_stop_lap
    FROM rivals)
SELECT a.race_id, a.driver_id, stop_lap, rival_driver_id, rival_stop_lap, o.position < r.position AS won
FROM attempts a
LEFT JOIN p o ON o.race_id = a.race_id AND o.driver_id = a.driver_id AND o.lap = rival_stop_lap + 1
LEFT JOIN p r ON r.race_id = a.race_id AND r.driver_id = a.rival_driver_id AND r.lap = rival_stop_lap + 1
WHERE rival_stop_lap > stop_lap AND rival_stop_lap <= stop_lap + 5
