WITH s AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops
           UNION SELECT DISTINCT race_id, driver_id, lap + 1 FROM pit_stops),
cl AS (SELECT DISTINCT ON (l.race_id, l.driver_id, l.lap) l.race_id, l.driver_id, l.lap, l.milliseconds
       FROM lap_times l
       WHERE l.milliseconds IS NOT NULL AND l.lap <> 1
         AND NOT EXISTS (SELECT 1 FROM s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap))
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS clean_laps, median(milliseconds)::DOUBLE AS median_ms,
       min(milliseconds) AS best_ms
FROM cl GROUP BY race_id, driver_id
