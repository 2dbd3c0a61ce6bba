WITH r AS (
    SELECT DISTINCT ON (x.result_id) x.*, ra.year, ra.date
    FROM results x JOIN races ra ON x.race_id = ra.race_id
)
SELECT CAST(year AS INTEGER) AS year, constructor_id, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(position) AS BIGINT) AS finishes, (count(*) - count(position)) / count(*) AS retirement_rate
FROM r GROUP BY year, constructor_id
