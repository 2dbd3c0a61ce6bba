WITH w AS (
    SELECT x.driver_id, arg_min(x.race_id, (ra.date, x.race_id)) AS race_id, min(ra.date) AS date
    FROM results x JOIN races ra ON x.race_id = ra.race_id WHERE x.position = 1 GROUP BY x.driver_id
),
a AS (SELECT w.driver_id, w.race_id, CAST(w.date AS DATE) AS race_date,
             CAST(date_diff('day', d.dob, CAST(w.date AS DATE)) AS INTEGER) AS age_days
      FROM w JOIN drivers d ON w.driver_id = d.driver_id WHERE d.dob IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY age_days, driver_id) AS INTEGER) AS place, driver_id, race_id, race_date, age_days
FROM a ORDER BY age_days, driver_id LIMIT 10
