WITH f AS (SELECT DISTINCT ON (result_id) result_id, race_id, driver_id, laps, milliseconds AS reported_ms FROM results
           WHERE milliseconds IS NOT NULL AND race_id IN (SELECT race_id FROM lap_times)),
l AS (SELECT DISTINCT ON (race_id, driver_id, lap) race_id, driver_id, lap, milliseconds FROM lap_times),
s AS (SELECT f.result_id, sum(l.milliseconds) AS lap_sum, count(l.milliseconds) AS timed_laps
      FROM f JOIN l ON f.race_id = l.race_id AND f.driver_id = l.driver_id AND l.lap BETWEEN 1 AND f.laps
      GROUP BY f.result_id),
x AS (SELECT f.*, CASE WHEN f.laps <= 0 THEN 0 WHEN s.timed_laps = f.laps THEN s.lap_sum END AS timed_ms
      FROM f LEFT JOIN s ON f.result_id = s.result_id)
SELECT result_id, race_id, driver_id, reported_ms, CAST(timed_ms AS BIGINT) AS timed_ms,
       CAST(timed_ms - reported_ms AS BIGINT) AS difference_ms
FROM x
