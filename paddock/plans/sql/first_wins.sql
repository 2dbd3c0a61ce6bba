WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
), c AS (
    SELECT driver_id, race_id, date, year, bool_or(coalesce(position = 1, false)) AS won, sum(points) AS race_points
    FROM r GROUP BY driver_id, race_id, date, year
),
i AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id) - 1 AS before FROM c)
SELECT driver_id, arg_min(race_id, (date, race_id)) AS race_id, CAST(arg_min(year, (date, race_id)) AS INTEGER) AS year,
       CAST(arg_min(before, (date, race_id)) AS BIGINT) AS races_before
FROM i WHERE won GROUP BY driver_id
