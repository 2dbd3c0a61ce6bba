WITH s AS (SELECT DISTINCT ON (p.race_id, p.driver_id, p.stop) p.*, ra.year
           FROM pit_stops p JOIN races ra ON p.race_id = ra.race_id WHERE p.milliseconds IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY milliseconds, race_id, driver_id, stop) AS place FROM s)
SELECT year, CAST(place AS INTEGER) AS place, race_id, driver_id, stop, milliseconds FROM r WHERE place <= 3
