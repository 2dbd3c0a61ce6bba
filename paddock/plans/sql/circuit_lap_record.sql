WITH x AS (SELECT l.*, ra.circuit_id, ra.date, ra.year FROM lap_times l JOIN races ra ON l.race_id = ra.race_id
           WHERE l.milliseconds IS NOT NULL)
SELECT circuit_id,
       arg_min(milliseconds, (milliseconds, date, race_id, driver_id, lap)) AS milliseconds,
       arg_min(race_id, (milliseconds, date, race_id, driver_id, lap)) AS race_id,
       arg_min(driver_id, (milliseconds, date, race_id, driver_id, lap)) AS driver_id,
       arg_min(lap, (milliseconds, date, race_id, driver_id, lap)) AS lap,
       arg_min(year, (milliseconds, date, race_id, driver_id, lap)) AS year
FROM x GROUP BY circuit_id
