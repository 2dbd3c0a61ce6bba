WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
), c AS (
    SELECT driver_id, race_id, date, year, bool_or(coalesce(position = 1, false)) AS won, sum(points) AS race_points
    FROM r GROUP BY driver_id, race_id, date, year
)
SELECT driver_id, race_id, race_points, sum(race_points) OVER w AS window_points,
       CAST(count(*) OVER w AS INTEGER) AS window_races
FROM c
WINDOW w AS (PARTITION BY driver_id ORDER BY date, race_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
