WITH q AS (SELECT DISTINCT ON (qualify_id) qualify_id, race_id, driver_id,
                  CASE WHEN regexp_full_match(q1, '(\d+):([0-5]\d)\.(\d{3})')
            THEN TRY_CAST(regexp_extract(q1, '^(\d+):', 1) AS BIGINT) * 60000
               + CAST(regexp_extract(q1, ':(\d{2})\.', 1) AS BIGINT) * 1000
               + CAST(regexp_extract(q1, '\.(\d{3})$', 1) AS BIGINT) END AS q1, CASE WHEN regexp_full_match(q2, '(\d+):([0-5]\d)\.(\d{3})')
            THEN TRY_CAST(regexp_extract(q2, '^(\d+):', 1) AS BIGINT) * 60000
               + CAST(regexp_extract(q2, ':(\d{2})\.', 1) AS BIGINT) * 1000
               + CAST(regexp_extract(q2, '\.(\d{3})$', 1) AS BIGINT) END AS q2, CASE WHEN regexp_full_match(q3, '(\d+):([0-5]\d)\.(\d{3})')
            THEN TRY_CAST(regexp_extract(q3, '^(\d+):', 1) AS BIGINT) * 60000
               + CAST(regexp_extract(q3, ':(\d{2})\.', 1) AS BIGINT) * 1000
               + CAST(regexp_extract(q3, '\.(\d{3})$', 1) AS BIGINT) END AS q3
           FROM qualifying),
b AS (SELECT *, least(q1, q2, q3) AS best_ms FROM q)
SELECT qualify_id, race_id, driver_id, best_ms,
       CASE WHEN q3 = best_ms THEN 'q3' WHEN q2 = best_ms THEN 'q2' WHEN q1 = best_ms THEN 'q1' END AS best_session,
       best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_to_pole_ms
FROM b
