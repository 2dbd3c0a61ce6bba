WITH r AS (SELECT DISTINCT ON (result_id) * FROM results)
SELECT grid, CAST(count(*) AS BIGINT) AS starts, CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       count(*) FILTER (WHERE position = 1) / count(*) AS win_rate
FROM r GROUP BY grid
