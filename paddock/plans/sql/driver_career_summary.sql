WITH r AS (SELECT DISTINCT ON (x.result_id) x.*, ra.year FROM results x LEFT JOIN races ra ON x.race_id = ra.race_id),
q AS (SELECT driver_id, count(DISTINCT race_id) AS poles FROM qualifying WHERE position = 1 GROUP BY ALL)
SELECT r.driver_id, CAST(count(DISTINCT r.race_id) AS BIGINT) AS starts,
       CAST(count(DISTINCT r.race_id) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(count(DISTINCT r.race_id) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums,
       CAST(coalesce(any_value(q.poles), 0) AS BIGINT) AS poles,
       CAST(count(DISTINCT r.race_id) FILTER (WHERE rank = 1) AS BIGINT) AS fastest_laps,
       sum(points) AS points, min(year) AS first_season, max(year) AS last_season
FROM r LEFT JOIN q ON r.driver_id = q.driver_id GROUP BY r.driver_id
