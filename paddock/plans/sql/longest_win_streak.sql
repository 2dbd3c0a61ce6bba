WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
), c AS (
    SELECT driver_id, race_id, date, year, bool_or(coalesce(position = 1, false)) AS won, sum(points) AS race_points
    FROM r GROUP BY driver_id, race_id, date, year
),
i AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id) AS idx FROM c),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY driver_id ORDER BY idx) AS island FROM i WHERE won),
s AS (SELECT driver_id, island, count(*) AS len, arg_min(race_id, idx) AS first_race, arg_max(race_id, idx) AS last_race,
             min(idx) AS start_idx FROM g GROUP BY ALL)
SELECT driver_id, CAST(arg_max(len, (len, -start_idx)) AS BIGINT) AS longest_streak,
       arg_max(first_race, (len, -start_idx)) AS streak_start_race_id,
       arg_max(last_race, (len, -start_idx)) AS streak_end_race_id
FROM s GROUP BY driver_id
