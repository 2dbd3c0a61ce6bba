WITH s AS (SELECT DISTINCT ON (race_id, driver_id, stop) * FROM pit_stops)
SELECT race_id, CAST(count(*) AS BIGINT) AS stops, CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers,
       avg(milliseconds) AS mean_ms, min(milliseconds) AS fastest_ms,
       arg_min(driver_id, (milliseconds, driver_id, stop)) FILTER (WHERE milliseconds IS NOT NULL) AS fastest_driver_id
FROM s GROUP BY race_id
