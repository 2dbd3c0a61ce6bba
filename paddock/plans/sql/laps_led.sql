SELECT race_id, driver_id, CAST(count(DISTINCT lap) AS BIGINT) AS laps_led, min(lap) AS first_lap_led, max(lap) AS last_lap_led
FROM lap_times WHERE position = 1 GROUP BY race_id, driver_id
