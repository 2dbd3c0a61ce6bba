WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
),
t AS (SELECT year, driver_id, sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins,
             count(DISTINCT constructor_id) AS constructors FROM r GROUP BY year, driver_id)
SELECT CAST(year AS INTEGER) AS year, driver_id, total_points, CAST(wins AS BIGINT) AS wins,
       CAST(constructors AS BIGINT) AS constructors,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM t
