WITH d AS (SELECT DISTINCT ON (driver_id) driver_id,
             nullif(regexp_replace(regexp_replace(struct_extract(name, 'forename'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS f,
             nullif(regexp_replace(regexp_replace(struct_extract(name, 'surname'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS s
           FROM drivers),
n AS (SELECT driver_id, CASE WHEN f IS NOT NULL AND s IS NOT NULL THEN f || ' ' || s ELSE coalesce(f, s) END AS display_name FROM d)
SELECT driver_id, display_name, lower(strip_accents(display_name)) AS name_key FROM n
