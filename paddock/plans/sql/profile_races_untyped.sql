-- Races profiled as text: numeric statistics over values that read as numbers.
SELECT 'race_id' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(race_id AS VARCHAR) AS v FROM races)
UNION ALL SELECT 'year' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(year AS VARCHAR) AS v FROM races)
UNION ALL SELECT 'round' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(round AS VARCHAR) AS v FROM races)
UNION ALL SELECT 'circuit_id' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(circuit_id AS VARCHAR) AS v FROM races)
UNION ALL SELECT 'name' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(name AS VARCHAR) AS v FROM races)
UNION ALL SELECT 'date' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(date AS VARCHAR) AS v FROM races)
UNION ALL SELECT 'time' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(time AS VARCHAR) AS v FROM races)
UNION ALL SELECT 'url' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(TRY_CAST(v AS DOUBLE)) AS mean, stddev_samp(TRY_CAST(v AS DOUBLE)) AS stddev, min(v) AS min, max(v) AS max FROM (SELECT CAST(url AS VARCHAR) AS v FROM races)
