WITH f AS (SELECT race_id, driver_id, max(laps) AS final_lap FROM results GROUP BY ALL),
pr AS (SELECT DISTINCT p.race_id, p.driver_id, f.final_lap FROM pit_stops p
       JOIN f ON p.race_id = f.race_id AND p.driver_id = f.driver_id WHERE f.final_lap > 0),
b AS (SELECT DISTINCT p.race_id, p.driver_id, p.lap FROM pit_stops p
      JOIN pr ON p.race_id = pr.race_id AND p.driver_id = pr.driver_id WHERE p.lap < pr.final_lap),
inner_stints AS (
    SELECT race_id, driver_id, row_number() OVER w AS stint, coalesce(lag(lap) OVER w + 1, 1) AS start_lap, lap AS end_lap
    FROM b WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)),
last_stint AS (
    SELECT pr.race_id, pr.driver_id, coalesce(count(b.lap), 0) + 1 AS stint, coalesce(max(b.lap) + 1, 1) AS start_lap,
           any_value(pr.final_lap) AS end_lap
    FROM pr LEFT JOIN b ON pr.race_id = b.race_id AND pr.driver_id = b.driver_id
    GROUP BY pr.race_id, pr.driver_id),
st AS (SELECT * FROM inner_stints UNION ALL SELECT * FROM last_stint), s AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops
           UNION SELECT DISTINCT race_id, driver_id, lap + 1 FROM pit_stops),
cl AS (SELECT DISTINCT ON (l.race_id, l.driver_id, l.lap) l.race_id, l.driver_id, l.lap, l.milliseconds
       FROM lap_times l
       WHERE l.milliseconds IS NOT NULL AND l.lap <> 1
         AND NOT EXISTS (SELECT 1 FROM s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap))
SELECT st.race_id, st.driver_id, CAST(st.stint AS INTEGER) AS stint, CAST(count(*) AS BIGINT) AS laps_used,
       regr_slope(cl.milliseconds::DOUBLE, cl.lap::DOUBLE) AS slope_ms_per_lap,
       regr_intercept(cl.milliseconds::DOUBLE, cl.lap::DOUBLE) AS intercept_ms
FROM st JOIN cl ON st.race_id = cl.race_id AND st.driver_id = cl.driver_id AND cl.lap BETWEEN st.start_lap AND st.end_lap
GROUP BY st.race_id, st.driver_id, st.stint
HAVING count(*) >= 3
