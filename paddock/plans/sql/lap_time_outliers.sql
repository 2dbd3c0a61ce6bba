WITH l AS (SELECT DISTINCT ON (race_id, driver_id, lap) * FROM lap_times),
m AS (SELECT race_id, median(milliseconds)::DOUBLE AS race_median_ms FROM l
      WHERE lap <> 1 AND milliseconds IS NOT NULL GROUP BY race_id)
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, m.race_median_ms, l.milliseconds / m.race_median_ms AS ratio
FROM l JOIN m ON l.race_id = m.race_id
WHERE l.milliseconds > 1.5 * m.race_median_ms
