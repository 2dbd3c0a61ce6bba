WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
),
t AS (SELECT year, constructor_id, sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins,
             count(DISTINCT driver_id) AS drivers FROM r GROUP BY year, constructor_id)
SELECT CAST(year AS INTEGER) AS year, constructor_id, total_points, CAST(wins AS BIGINT) AS wins,
       CAST(drivers AS BIGINT) AS drivers,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM t
