WITH c AS (SELECT DISTINCT ON (circuit_id) circuit_id, name FROM circuits),
h AS (SELECT circuit_id, count(*) AS races_hosted, min(year) AS first_year, max(year) AS last_year FROM races GROUP BY ALL),
w AS (SELECT ra.circuit_id, count(DISTINCT x.driver_id) AS distinct_winners
      FROM results x JOIN races ra ON x.race_id = ra.race_id WHERE x.position = 1 GROUP BY ALL)
SELECT c.circuit_id, c.name, CAST(coalesce(h.races_hosted, 0) AS BIGINT) AS races_hosted, h.first_year, h.last_year,
       CAST(coalesce(w.distinct_winners, 0) AS BIGINT) AS distinct_winners
FROM c LEFT JOIN h ON c.circuit_id = h.circuit_id LEFT JOIN w ON c.circuit_id = w.circuit_id
