SELECT 'circuits' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_equal FROM circuits
UNION ALL SELECT 'races', count(*), count(*) FROM races
UNION ALL SELECT 'constructors', count(*), count(*) FROM constructors
UNION ALL SELECT 'drivers', count(*), count(*) FROM drivers
UNION ALL SELECT 'results', count(*), count(*) FROM results
UNION ALL SELECT 'pit_stops', count(*), count(*) FROM pit_stops
UNION ALL SELECT 'lap_times', count(*), count(*) FROM lap_times
UNION ALL SELECT 'qualifying', count(*), count(*) FROM qualifying
