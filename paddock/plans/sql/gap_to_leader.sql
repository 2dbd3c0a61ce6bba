WITH l AS (SELECT DISTINCT ON (race_id, driver_id, lap) * FROM lap_times),
c AS (
    SELECT *, CASE WHEN count(*) FILTER (WHERE lap >= 1 AND milliseconds IS NOT NULL) OVER w = lap
                   THEN sum(CASE WHEN lap >= 1 THEN milliseconds END) OVER w END AS cumulative_ms
    FROM l
    WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT race_id, driver_id, lap, CAST(cumulative_ms AS BIGINT) AS cumulative_ms,
       CAST(cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM c WHERE cumulative_ms IS NOT NULL
