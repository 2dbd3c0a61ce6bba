WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
),
p AS (SELECT year, date, race_id, driver_id, sum(points) AS race_points FROM r GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, race_id, driver_id, race_points,
       sum(race_points) OVER w AS cumulative_points, CAST(count(*) OVER w AS BIGINT) AS races_so_far
FROM p
WINDOW w AS (PARTITION BY year, driver_id ORDER BY date, race_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
