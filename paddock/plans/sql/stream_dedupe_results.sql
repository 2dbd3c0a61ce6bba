SELECT DISTINCT ON (result_id) * FROM results
