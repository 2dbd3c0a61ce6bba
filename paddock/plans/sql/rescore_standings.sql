-- Default scale: 10, 8, 6, 5, 4, 3, 2, 1 for positions 1 to 8.
WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
),
t AS (SELECT year, driver_id,
             sum(CASE WHEN position BETWEEN 1 AND 8 THEN [10, 8, 6, 5, 4, 3, 2, 1][position] ELSE 0 END)::DOUBLE AS points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM r GROUP BY year, driver_id)
SELECT CAST(year AS INTEGER) AS year, driver_id, points, CAST(wins AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY year ORDER BY points DESC, wins DESC) AS INTEGER) AS rank
FROM t
