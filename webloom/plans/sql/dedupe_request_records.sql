WITH req AS (SELECT DISTINCT ON (request_id) * FROM request_records ORDER BY request_id) SELECT request_id, ts, ingest_ts, method, path, file_arg, x_country, x_gender, x_age, x_income, client_ip, zone_path, storage_error FROM req
