SELECT driver_id, driver_ref, number, code,
       struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name, dob, nationality
FROM drivers
