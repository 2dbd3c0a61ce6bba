WITH s AS (SELECT DISTINCT ON (race_id, driver_id, stop) * FROM pit_stops),
p AS (SELECT *,
        CASE WHEN regexp_full_match(duration, '\d+\.\d{3}')
               THEN TRY_CAST(regexp_extract(duration, '^(\d+)\.', 1) AS BIGINT) * 1000
                  + CAST(regexp_extract(duration, '\.(\d{3})$', 1) AS BIGINT)
             WHEN regexp_full_match(duration, '\d+:\d{2}\.\d{3}')
               THEN TRY_CAST(regexp_extract(duration, '^(\d+):', 1) AS BIGINT) * 60000
                  + CAST(regexp_extract(duration, ':(\d{2})\.', 1) AS BIGINT) * 1000
                  + CAST(regexp_extract(duration, '\.(\d{3})$', 1) AS BIGINT) END AS duration_ms
      FROM s)
SELECT race_id, driver_id, stop, duration_ms, milliseconds, duration_ms = milliseconds AS agrees FROM p
