WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
),
e AS (SELECT DISTINCT driver_id, race_id, constructor_id, date FROM r),
i AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id, constructor_id) AS idx FROM e),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY driver_id, constructor_id ORDER BY idx) AS island FROM i),
s AS (SELECT driver_id, constructor_id, island, min(idx) AS first_idx, arg_min(race_id, idx) AS first_race_id,
             arg_max(race_id, idx) AS last_race_id, arg_min(date, idx) AS first_date, arg_max(date, idx) AS last_date,
             count(*) AS races FROM g GROUP BY ALL)
SELECT driver_id, CAST(row_number() OVER (PARTITION BY driver_id ORDER BY first_idx) AS INTEGER) AS spell, constructor_id,
       first_race_id, last_race_id, CAST(first_date AS DATE) AS first_date, CAST(last_date AS DATE) AS last_date,
       CAST(races AS BIGINT) AS races
FROM s
