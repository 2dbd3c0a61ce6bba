WITH p AS (SELECT DISTINCT race_id, driver_id FROM qualifying WHERE position = 1),
pr AS (SELECT DISTINCT p.race_id, ra.year,
              EXISTS (SELECT 1 FROM results x JOIN p p2 ON x.race_id = p2.race_id AND x.driver_id = p2.driver_id
                      WHERE x.race_id = p.race_id AND x.position = 1) AS won
       FROM p JOIN races ra ON p.race_id = ra.race_id)
SELECT year, CAST(count(*) AS BIGINT) AS pole_races, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS pole_wins,
       count(*) FILTER (WHERE won) / count(*) AS conversion
FROM pr GROUP BY year
