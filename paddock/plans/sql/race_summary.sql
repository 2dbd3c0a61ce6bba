WITH r AS (SELECT DISTINCT ON (result_id) * FROM results),
a AS (SELECT race_id, count(DISTINCT driver_id) AS entrants,
             count(DISTINCT driver_id) FILTER (WHERE position IS NOT NULL) AS finishers,
             min(driver_id) FILTER (WHERE position = 1) AS winner_driver_id, sum(points) AS points_awarded
      FROM r GROUP BY race_id),
w AS (SELECT race_id, driver_id, min(laps) AS laps FROM r WHERE position = 1 GROUP BY ALL)
SELECT ra.race_id, ra.year, ra.name, CAST(coalesce(a.entrants, 0) AS BIGINT) AS entrants,
       CAST(coalesce(a.finishers, 0) AS BIGINT) AS finishers, a.winner_driver_id,
       w.laps AS winner_laps, coalesce(a.points_awarded, 0.0) AS points_awarded
FROM races ra LEFT JOIN a ON ra.race_id = a.race_id
LEFT JOIN w ON w.race_id = a.race_id AND w.driver_id = a.winner_driver_id
