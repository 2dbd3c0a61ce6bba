WITH l AS (SELECT DISTINCT ON (race_id, driver_id, lap) * FROM lap_times),
p AS (SELECT *, lag(lap) OVER w AS prev_lap, lag(position) OVER w AS prev_pos FROM l
      WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)),
d AS (SELECT *, CASE WHEN prev_lap = lap - 1 AND prev_pos IS NOT NULL AND position IS NOT NULL THEN prev_pos - position END AS delta FROM p)
SELECT race_id, driver_id, CAST(coalesce(sum(greatest(delta, 0)), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(greatest(-delta, 0)), 0) AS BIGINT) AS places_lost
FROM d GROUP BY race_id, driver_id
