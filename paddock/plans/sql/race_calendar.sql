SELECT ra.race_id, ra.year, ra.round, ra.name, CAST(ra.date AS DATE) AS race_date, c.name AS circuit_name,
       CAST(row_number() OVER (PARTITION BY ra.year ORDER BY CAST(ra.date AS DATE), ra.race_id) AS INTEGER) AS calendar_index
FROM races ra
LEFT JOIN (SELECT DISTINCT ON (circuit_id) circuit_id, name FROM circuits) c ON ra.circuit_id = c.circuit_id
