WITH r AS (SELECT DISTINCT ON (x.result_id) x.*, ra.year FROM results x JOIN races ra ON x.race_id = ra.race_id),
t AS (SELECT year, constructor_id, sum(points) AS points FROM r GROUP BY year, constructor_id)
SELECT CAST(year AS INTEGER) AS year, constructor_id, points, sum(points) OVER (PARTITION BY year) AS season_points,
       CASE WHEN sum(points) OVER (PARTITION BY year) <> 0 THEN points / sum(points) OVER (PARTITION BY year) END AS share
FROM t
