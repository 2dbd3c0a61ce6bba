WITH published AS (
    SELECT ra.year, sum(r.points) AS published FROM results r
    JOIN races ra ON r.race_id = ra.race_id JOIN circuits ci ON ra.circuit_id = ci.circuit_id
    JOIN drivers d ON r.driver_id = d.driver_id JOIN constructors c ON r.constructor_id = c.constructor_id
    GROUP BY ALL),
rows_by_season AS (
    SELECT ra.year, r.result_id, r.points, row_number() OVER (PARTITION BY r.result_id) AS copy,
           (SELECT count(*) FROM constructors c WHERE c.constructor_id = r.constructor_id)
           * (SELECT count(*) FROM drivers d WHERE d.driver_id = r.driver_id)
           * (SELECT count(*) FROM circuits ci WHERE ci.circuit_id = ra.circuit_id) AS times
    FROM results r LEFT JOIN races ra ON r.race_id = ra.race_id)
SELECT s.year AS race_year, sum(s.points) FILTER (copy = 1) AS awarded,
       coalesce(sum(s.points) FILTER (copy > 1), 0) AS repeated,
       coalesce(sum(s.points) FILTER (coalesce(times, 0) = 0), 0) AS dropped,
       coalesce(sum(s.points * (times - 1)) FILTER (times > 1), 0) AS multiplied,
       coalesce(any_value(p.published), 0) AS published
FROM rows_by_season s LEFT JOIN published p ON p.year = s.year
GROUP BY s.year
