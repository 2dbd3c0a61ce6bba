-- Fields inferred from drivers as JSON Lines: present when some row carries a value.
SELECT 'code' AS field_name, 'string' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE code IS NOT NULL)
UNION ALL SELECT 'dob' AS field_name, 'string' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE dob IS NOT NULL)
UNION ALL SELECT 'driver_id' AS field_name, 'bigint' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE driver_id IS NOT NULL)
UNION ALL SELECT 'driver_ref' AS field_name, 'string' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE driver_ref IS NOT NULL)
UNION ALL SELECT 'name' AS field_name, 'struct<forename:string,surname:string>' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE name IS NOT NULL)
UNION ALL SELECT 'nationality' AS field_name, 'string' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE nationality IS NOT NULL)
UNION ALL SELECT 'number' AS field_name, 'bigint' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE number IS NOT NULL)
UNION ALL SELECT 'url' AS field_name, 'string' AS data_type WHERE EXISTS (SELECT 1 FROM drivers WHERE url IS NOT NULL)
