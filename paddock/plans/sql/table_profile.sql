-- Rows, NULLs and distinct non-NULL values of every column of the eight raw tables.
SELECT 'circuits' AS table_name, 'circuit_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(circuit_id) AS BIGINT) AS null_count, CAST(count(DISTINCT circuit_id) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'circuit_ref' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(circuit_ref) AS BIGINT) AS null_count, CAST(count(DISTINCT circuit_ref) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(name) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'location' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(location) AS BIGINT) AS null_count, CAST(count(DISTINCT location) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(country) AS BIGINT) AS null_count, CAST(count(DISTINCT country) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'lat' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(lat) AS BIGINT) AS null_count, CAST(count(DISTINCT lat) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'lng' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(lng) AS BIGINT) AS null_count, CAST(count(DISTINCT lng) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'alt' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(alt) AS BIGINT) AS null_count, CAST(count(DISTINCT alt) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'circuits' AS table_name, 'url' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(url) AS BIGINT) AS null_count, CAST(count(DISTINCT url) AS BIGINT) AS distinct_count FROM circuits
UNION ALL SELECT 'races' AS table_name, 'race_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(race_id) AS BIGINT) AS null_count, CAST(count(DISTINCT race_id) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'races' AS table_name, 'year' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(year) AS BIGINT) AS null_count, CAST(count(DISTINCT year) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'races' AS table_name, 'round' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(round) AS BIGINT) AS null_count, CAST(count(DISTINCT round) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'races' AS table_name, 'circuit_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(circuit_id) AS BIGINT) AS null_count, CAST(count(DISTINCT circuit_id) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'races' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(name) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'races' AS table_name, 'date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(date) AS BIGINT) AS null_count, CAST(count(DISTINCT date) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'races' AS table_name, 'time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(time) AS BIGINT) AS null_count, CAST(count(DISTINCT time) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'races' AS table_name, 'url' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(url) AS BIGINT) AS null_count, CAST(count(DISTINCT url) AS BIGINT) AS distinct_count FROM races
UNION ALL SELECT 'constructors' AS table_name, 'constructor_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(constructor_id) AS BIGINT) AS null_count, CAST(count(DISTINCT constructor_id) AS BIGINT) AS distinct_count FROM constructors
UNION ALL SELECT 'constructors' AS table_name, 'constructor_ref' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(constructor_ref) AS BIGINT) AS null_count, CAST(count(DISTINCT constructor_ref) AS BIGINT) AS distinct_count FROM constructors
UNION ALL SELECT 'constructors' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(name) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count FROM constructors
UNION ALL SELECT 'constructors' AS table_name, 'nationality' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(nationality) AS BIGINT) AS null_count, CAST(count(DISTINCT nationality) AS BIGINT) AS distinct_count FROM constructors
UNION ALL SELECT 'constructors' AS table_name, 'url' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(url) AS BIGINT) AS null_count, CAST(count(DISTINCT url) AS BIGINT) AS distinct_count FROM constructors
UNION ALL SELECT 'drivers' AS table_name, 'driver_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(driver_id) AS BIGINT) AS null_count, CAST(count(DISTINCT driver_id) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'drivers' AS table_name, 'driver_ref' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(driver_ref) AS BIGINT) AS null_count, CAST(count(DISTINCT driver_ref) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'drivers' AS table_name, 'number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(number) AS BIGINT) AS null_count, CAST(count(DISTINCT number) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'drivers' AS table_name, 'code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(code) AS BIGINT) AS null_count, CAST(count(DISTINCT code) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'drivers' AS table_name, 'name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(name) AS BIGINT) AS null_count, CAST(count(DISTINCT name) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'drivers' AS table_name, 'dob' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(dob) AS BIGINT) AS null_count, CAST(count(DISTINCT dob) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'drivers' AS table_name, 'nationality' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(nationality) AS BIGINT) AS null_count, CAST(count(DISTINCT nationality) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'drivers' AS table_name, 'url' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(url) AS BIGINT) AS null_count, CAST(count(DISTINCT url) AS BIGINT) AS distinct_count FROM drivers
UNION ALL SELECT 'results' AS table_name, 'result_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(result_id) AS BIGINT) AS null_count, CAST(count(DISTINCT result_id) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'race_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(race_id) AS BIGINT) AS null_count, CAST(count(DISTINCT race_id) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'driver_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(driver_id) AS BIGINT) AS null_count, CAST(count(DISTINCT driver_id) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'constructor_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(constructor_id) AS BIGINT) AS null_count, CAST(count(DISTINCT constructor_id) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(number) AS BIGINT) AS null_count, CAST(count(DISTINCT number) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'grid' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(grid) AS BIGINT) AS null_count, CAST(count(DISTINCT grid) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'position' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(position) AS BIGINT) AS null_count, CAST(count(DISTINCT position) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'position_text' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(position_text) AS BIGINT) AS null_count, CAST(count(DISTINCT position_text) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'position_order' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(position_order) AS BIGINT) AS null_count, CAST(count(DISTINCT position_order) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'points' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(points) AS BIGINT) AS null_count, CAST(count(DISTINCT points) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'laps' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(laps) AS BIGINT) AS null_count, CAST(count(DISTINCT laps) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(time) AS BIGINT) AS null_count, CAST(count(DISTINCT time) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'milliseconds' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(milliseconds) AS BIGINT) AS null_count, CAST(count(DISTINCT milliseconds) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'fastest_lap' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(fastest_lap) AS BIGINT) AS null_count, CAST(count(DISTINCT fastest_lap) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'rank' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(rank) AS BIGINT) AS null_count, CAST(count(DISTINCT rank) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'fastest_lap_time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(fastest_lap_time) AS BIGINT) AS null_count, CAST(count(DISTINCT fastest_lap_time) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'fastest_lap_speed' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(fastest_lap_speed) AS BIGINT) AS null_count, CAST(count(DISTINCT fastest_lap_speed) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'results' AS table_name, 'status_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(status_id) AS BIGINT) AS null_count, CAST(count(DISTINCT status_id) AS BIGINT) AS distinct_count FROM results
UNION ALL SELECT 'pit_stops' AS table_name, 'race_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(race_id) AS BIGINT) AS null_count, CAST(count(DISTINCT race_id) AS BIGINT) AS distinct_count FROM pit_stops
UNION ALL SELECT 'pit_stops' AS table_name, 'driver_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(driver_id) AS BIGINT) AS null_count, CAST(count(DISTINCT driver_id) AS BIGINT) AS distinct_count FROM pit_stops
UNION ALL SELECT 'pit_stops' AS table_name, 'stop' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(stop) AS BIGINT) AS null_count, CAST(count(DISTINCT stop) AS BIGINT) AS distinct_count FROM pit_stops
UNION ALL SELECT 'pit_stops' AS table_name, 'lap' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(lap) AS BIGINT) AS null_count, CAST(count(DISTINCT lap) AS BIGINT) AS distinct_count FROM pit_stops
UNION ALL SELECT 'pit_stops' AS table_name, 'time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(time) AS BIGINT) AS null_count, CAST(count(DISTINCT time) AS BIGINT) AS distinct_count FROM pit_stops
UNION ALL SELECT 'pit_stops' AS table_name, 'duration' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(duration) AS BIGINT) AS null_count, CAST(count(DISTINCT duration) AS BIGINT) AS distinct_count FROM pit_stops
UNION ALL SELECT 'pit_stops' AS table_name, 'milliseconds' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(milliseconds) AS BIGINT) AS null_count, CAST(count(DISTINCT milliseconds) AS BIGINT) AS distinct_count FROM pit_stops
UNION ALL SELECT 'lap_times' AS table_name, 'race_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(race_id) AS BIGINT) AS null_count, CAST(count(DISTINCT race_id) AS BIGINT) AS distinct_count FROM lap_times
UNION ALL SELECT 'lap_times' AS table_name, 'driver_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(driver_id) AS BIGINT) AS null_count, CAST(count(DISTINCT driver_id) AS BIGINT) AS distinct_count FROM lap_times
UNION ALL SELECT 'lap_times' AS table_name, 'lap' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(lap) AS BIGINT) AS null_count, CAST(count(DISTINCT lap) AS BIGINT) AS distinct_count FROM lap_times
UNION ALL SELECT 'lap_times' AS table_name, 'position' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(position) AS BIGINT) AS null_count, CAST(count(DISTINCT position) AS BIGINT) AS distinct_count FROM lap_times
UNION ALL SELECT 'lap_times' AS table_name, 'time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(time) AS BIGINT) AS null_count, CAST(count(DISTINCT time) AS BIGINT) AS distinct_count FROM lap_times
UNION ALL SELECT 'lap_times' AS table_name, 'milliseconds' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(milliseconds) AS BIGINT) AS null_count, CAST(count(DISTINCT milliseconds) AS BIGINT) AS distinct_count FROM lap_times
UNION ALL SELECT 'qualifying' AS table_name, 'qualify_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(qualify_id) AS BIGINT) AS null_count, CAST(count(DISTINCT qualify_id) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'race_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(race_id) AS BIGINT) AS null_count, CAST(count(DISTINCT race_id) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'driver_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(driver_id) AS BIGINT) AS null_count, CAST(count(DISTINCT driver_id) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'constructor_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(constructor_id) AS BIGINT) AS null_count, CAST(count(DISTINCT constructor_id) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(number) AS BIGINT) AS null_count, CAST(count(DISTINCT number) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'position' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(position) AS BIGINT) AS null_count, CAST(count(DISTINCT position) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'q1' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(q1) AS BIGINT) AS null_count, CAST(count(DISTINCT q1) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'q2' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(q2) AS BIGINT) AS null_count, CAST(count(DISTINCT q2) AS BIGINT) AS distinct_count FROM qualifying
UNION ALL SELECT 'qualifying' AS table_name, 'q3' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count(q3) AS BIGINT) AS null_count, CAST(count(DISTINCT q3) AS BIGINT) AS distinct_count FROM qualifying
