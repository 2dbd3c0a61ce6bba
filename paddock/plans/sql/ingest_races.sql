-- Processed races without the audit columns; the start is wall-clock time.
SELECT race_id, year AS race_year, round, circuit_id, name,
       CASE WHEN regexp_full_match(date || ' ' || time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
FROM races
