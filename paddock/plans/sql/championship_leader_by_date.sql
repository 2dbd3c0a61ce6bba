-- Brute force: every driver entered so far, at every race date of the season.
WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
),
dates AS (SELECT DISTINCT year, date FROM races),
entered AS (SELECT year, driver_id, min(date) AS first_date FROM r GROUP BY ALL),
standing AS (
    SELECT d.year, d.date, e.driver_id,
           coalesce((SELECT sum(points) FROM r WHERE r.year = d.year AND r.driver_id = e.driver_id AND r.date <= d.date), 0) AS pts
    FROM dates d JOIN entered e ON e.year = d.year AND e.first_date <= d.date
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, date ORDER BY pts DESC, driver_id) AS rn,
           count(*) OVER (PARTITION BY year, date) AS n
    FROM standing
)
SELECT CAST(a.year AS INTEGER) AS year, CAST(a.date AS DATE) AS race_date, a.driver_id AS leader_driver_id,
       a.pts AS leader_points, CASE WHEN a.n > 1 THEN a.pts - b.pts END AS margin
FROM ranked a LEFT JOIN ranked b ON a.year = b.year AND a.date = b.date AND b.rn = 2
WHERE a.rn = 1
