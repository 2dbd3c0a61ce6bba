WITH t AS (SELECT race_id, driver_id, count(DISTINCT lap) AS laps_timed, max(lap) AS max_lap FROM lap_times GROUP BY ALL),
r AS (SELECT race_id, driver_id, max(laps) AS laps_reported FROM results
      WHERE race_id IN (SELECT race_id FROM lap_times) GROUP BY ALL),
j AS (SELECT coalesce(r.race_id, t.race_id) AS race_id, coalesce(r.driver_id, t.driver_id) AS driver_id,
             r.laps_reported, CAST(coalesce(t.laps_timed, 0) AS BIGINT) AS laps_timed, t.max_lap
      FROM r FULL JOIN t ON r.race_id = t.race_id AND r.driver_id = t.driver_id)
SELECT *, CASE WHEN laps_reported IS NULL THEN 'missing_result'
               WHEN laps_timed = 0 AND laps_reported > 0 THEN 'missing_laps'
               WHEN (laps_reported = laps_timed AND laps_timed = max_lap) OR (laps_reported = 0 AND laps_timed = 0) THEN 'match'
               ELSE 'mismatch' END AS status
FROM j
