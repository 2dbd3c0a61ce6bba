WITH laps AS (
    SELECT 'race' AS session, race_id, driver_id, lap, any_value(milliseconds) AS ms FROM lap_times
    WHERE milliseconds IS NOT NULL GROUP BY race_id, driver_id, lap
    UNION ALL
    SELECT 'sprint', race_id, driver_id, lap, any_value(milliseconds) FROM sprint_laps
    WHERE milliseconds IS NOT NULL GROUP BY race_id, driver_id, lap),
typical AS (SELECT session, race_id, median(ms) AS typical FROM laps WHERE lap <> 1 GROUP BY ALL),
field AS (SELECT session, race_id, lap, median(ms) AS field FROM laps GROUP BY ALL),
slow AS (SELECT session, race_id, lap, field / typical AS slowdown,
                lap - row_number() OVER (PARTITION BY session, race_id ORDER BY lap) AS run
         FROM field JOIN typical USING (session, race_id) WHERE field >= 1.25 * typical),
periods AS (SELECT session, race_id, min(lap) AS start_lap, max(lap) AS end_lap, max(slowdown) AS slowdown
            FROM slow GROUP BY session, race_id, run)
SELECT p.session, p.race_id, CAST(row_number() OVER (PARTITION BY p.session, p.race_id ORDER BY start_lap) AS INTEGER) AS period,
       start_lap, end_lap,
       (SELECT count(DISTINCT l.driver_id) FROM laps l WHERE l.session = p.session AND l.race_id = p.race_id
                                                         AND l.lap BETWEEN p.start_lap AND p.end_lap) AS drivers,
       slowdown
FROM periods p
