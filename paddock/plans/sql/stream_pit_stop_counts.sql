WITH s AS (SELECT DISTINCT ON (race_id, driver_id, stop) * FROM pit_stops)
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, arg_max(lap, stop) AS last_stop_lap
FROM s GROUP BY race_id, driver_id
