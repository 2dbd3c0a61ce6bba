WITH checks AS (
    SELECT 'races' AS table_name, 'circuit_id' AS column_name, circuit_id AS v,
           circuit_id NOT IN (SELECT circuit_id FROM circuits) AS orphan FROM races WHERE circuit_id IS NOT NULL
    UNION ALL SELECT 'results', 'race_id', race_id, race_id NOT IN (SELECT race_id FROM races) FROM results WHERE race_id IS NOT NULL
    UNION ALL SELECT 'qualifying', 'race_id', race_id, race_id NOT IN (SELECT race_id FROM races) FROM qualifying WHERE race_id IS NOT NULL
    UNION ALL SELECT 'pit_stops', 'race_id', race_id, race_id NOT IN (SELECT race_id FROM races) FROM pit_stops WHERE race_id IS NOT NULL
    UNION ALL SELECT 'lap_times', 'race_id', race_id, race_id NOT IN (SELECT race_id FROM races) FROM lap_times WHERE race_id IS NOT NULL
    UNION ALL SELECT 'results', 'driver_id', driver_id, driver_id NOT IN (SELECT driver_id FROM drivers) FROM results WHERE driver_id IS NOT NULL
    UNION ALL SELECT 'qualifying', 'driver_id', driver_id, driver_id NOT IN (SELECT driver_id FROM drivers) FROM qualifying WHERE driver_id IS NOT NULL
    UNION ALL SELECT 'pit_stops', 'driver_id', driver_id, driver_id NOT IN (SELECT driver_id FROM drivers) FROM pit_stops WHERE driver_id IS NOT NULL
    UNION ALL SELECT 'lap_times', 'driver_id', driver_id, driver_id NOT IN (SELECT driver_id FROM drivers) FROM lap_times WHERE driver_id IS NOT NULL
    UNION ALL SELECT 'results', 'constructor_id', constructor_id, constructor_id NOT IN (SELECT constructor_id FROM constructors) FROM results WHERE constructor_id IS NOT NULL
    UNION ALL SELECT 'qualifying', 'constructor_id', constructor_id, constructor_id NOT IN (SELECT constructor_id FROM constructors) FROM qualifying WHERE constructor_id IS NOT NULL
),
names AS (SELECT DISTINCT table_name, column_name FROM checks)
SELECT n.table_name, n.column_name,
       CAST((SELECT count(*) FROM checks c WHERE c.table_name = n.table_name AND c.column_name = n.column_name AND c.orphan) AS BIGINT) AS orphan_rows,
       CAST((SELECT count(DISTINCT v) FROM checks c WHERE c.table_name = n.table_name AND c.column_name = n.column_name AND c.orphan) AS BIGINT) AS orphan_values
FROM names n
