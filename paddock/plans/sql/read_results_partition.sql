-- Rows of race 7 without race_id and the audit columns.
SELECT result_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points,
       laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed
FROM results WHERE race_id = 7
