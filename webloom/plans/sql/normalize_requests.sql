WITH req AS (SELECT DISTINCT ON (request_id) * FROM request_records ORDER BY request_id) SELECT request_id, ts, method, path, file_arg, regexp_replace(coalesce(x_country, ''), '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS country, regexp_replace(coalesce(x_gender, ''), '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS gender, coalesce(TRY_CAST(regexp_extract(x_age, '^[\p{Z}\t\n\x0B\f\r\x{85}]*([+-]?[0-9]+)[\p{Z}\t\n\x0B\f\r\x{85}]*$', 1) AS BIGINT), 0) AS age, coalesce(TRY_CAST(regexp_extract(x_income, '^[\p{Z}\t\n\x0B\f\r\x{85}]*([+-]?[0-9]+)[\p{Z}\t\n\x0B\f\r\x{85}]*$', 1) AS BIGINT), 0) AS income, client_ip, CASE WHEN zone_path IS NULL THEN 'unknown' ELSE regexp_extract(zone_path, '([^/]*)$', 1) END AS zone, storage_error FROM req
