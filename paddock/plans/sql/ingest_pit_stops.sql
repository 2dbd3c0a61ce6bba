SELECT race_id, driver_id, stop, lap, time, duration, milliseconds FROM pit_stops
