-- Presentation race_results without the build time (created_date).
WITH race_results AS (
    SELECT ra.name AS race_name, ra.year AS race_year, ci.location AS circuit_location,
           struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
           d.number AS driver_number, d.nationality AS driver_nationality, c.name AS team,
           r.grid, r.fastest_lap, r.time AS race_time, r.points, r.position
    FROM results r
    JOIN races ra ON r.race_id = ra.race_id
    JOIN circuits ci ON ra.circuit_id = ci.circuit_id
    JOIN drivers d ON r.driver_id = d.driver_id
    JOIN constructors c ON r.constructor_id = c.constructor_id
)
SELECT race_name, CAST(race_year AS INTEGER) AS race_year, circuit_location, driver_name,
       CAST(driver_number AS INTEGER) AS driver_number, driver_nationality, team, grid, fastest_lap,
       race_time, points, position
FROM race_results
