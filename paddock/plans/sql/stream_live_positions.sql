WITH l AS (SELECT DISTINCT ON (race_id, driver_id, lap) * FROM lap_times)
SELECT race_id, driver_id, max(lap) AS last_lap, arg_max_null(position, lap) AS position,
       CAST(count(milliseconds) AS BIGINT) AS laps_with_time, CAST(sum(milliseconds) AS BIGINT) AS elapsed_ms
FROM l GROUP BY race_id, driver_id
