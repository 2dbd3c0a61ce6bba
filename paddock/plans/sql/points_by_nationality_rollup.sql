WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
),
x AS (SELECT r.year, d.nationality, r.driver_id, r.points FROM r JOIN drivers d ON r.driver_id = d.driver_id)
SELECT 'detail' AS level, CAST(year AS INTEGER) AS year, nationality, sum(points) AS points,
       CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers FROM x GROUP BY year, nationality
UNION ALL
SELECT 'year', CAST(year AS INTEGER), NULL, sum(points), CAST(count(DISTINCT driver_id) AS BIGINT) FROM x GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, sum(points), CAST(count(DISTINCT driver_id) AS BIGINT) FROM x
