SELECT race_id, arg_min(driver_id, (milliseconds, driver_id, lap)) AS driver_id,
       arg_min(lap, (milliseconds, driver_id, lap)) AS lap, arg_min(time, (milliseconds, driver_id, lap)) AS time,
       min(milliseconds) AS milliseconds
FROM lap_times WHERE milliseconds IS NOT NULL GROUP BY race_id
