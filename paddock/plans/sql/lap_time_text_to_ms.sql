WITH l AS (SELECT DISTINCT ON (race_id, driver_id, lap) * FROM lap_times)
SELECT race_id, driver_id, lap, CASE WHEN regexp_full_match(time, '(\d+):([0-5]\d)\.(\d{3})')
            THEN TRY_CAST(regexp_extract(time, '^(\d+):', 1) AS BIGINT) * 60000
               + CAST(regexp_extract(time, ':(\d{2})\.', 1) AS BIGINT) * 1000
               + CAST(regexp_extract(time, '\.(\d{3})$', 1) AS BIGINT) END AS parsed_ms, milliseconds,
       (CASE WHEN regexp_full_match(time, '(\d+):([0-5]\d)\.(\d{3})')
            THEN TRY_CAST(regexp_extract(time, '^(\d+):', 1) AS BIGINT) * 60000
               + CAST(regexp_extract(time, ':(\d{2})\.', 1) AS BIGINT) * 1000
               + CAST(regexp_extract(time, '\.(\d{3})$', 1) AS BIGINT) END) = milliseconds AS agrees
FROM l
