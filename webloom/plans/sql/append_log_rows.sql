WITH req AS (SELECT DISTINCT ON (request_id) * FROM request_records ORDER BY request_id), f AS (SELECT r.*, coalesce(x_country, '') AS c_raw, regexp_replace(coalesce(x_country, ''), '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS c_strip, regexp_replace(path, '^/+', '') AS key_plain, CASE WHEN split_part(path, '?', 1) IN ('', '/') THEN CASE WHEN file_arg IS NOT NULL AND file_arg <> '' THEN 'webdir/' || file_arg END ELSE regexp_replace(split_part(path, '?', 1), '^/+', '') END AS key_fn, split_part(path, '?', 1) AS fn_path FROM req r), g AS (SELECT f.*, c_raw IN (SELECT country FROM denied_countries) AS den_raw, c_strip IN (SELECT country FROM denied_countries) AS den_strip, key_plain IN (SELECT name FROM site_objects) AS ex_plain, coalesce(key_fn IN (SELECT name FROM site_objects), false) AS ex_fn FROM f), cl AS (SELECT *, CAST(CASE o WHEN 'bad_method' THEN 501 WHEN 'health' THEN 200 WHEN 'forbidden' THEN 400 WHEN 'no_file' THEN 400 WHEN 'error' THEN 500 WHEN 'not_found' THEN 404 ELSE 200 END AS INT) AS status FROM (SELECT g.*, 'logged' AS profile, c_strip AS country, den_strip AS is_forbidden, key_plain AS object_key, CASE WHEN method <> 'GET' THEN 'bad_method' WHEN den_strip THEN 'forbidden' WHEN coalesce(storage_error, false) THEN 'error' WHEN key_plain = '' OR NOT ex_plain THEN 'not_found' ELSE 'served' END AS o FROM g) t) SELECT request_id, c_strip AS country, client_ip, regexp_replace(coalesce(x_gender, ''), '^[\p{Z}\t\n\x0B\f\r\x{85}]+|[\p{Z}\t\n\x0B\f\r\x{85}]+$', '', 'g') AS gender, coalesce(TRY_CAST(regexp_extract(x_age, '^[\p{Z}\t\n\x0B\f\r\x{85}]*([+-]?[0-9]+)[\p{Z}\t\n\x0B\f\r\x{85}]*$', 1) AS BIGINT), 0) AS age, coalesce(TRY_CAST(regexp_extract(x_income, '^[\p{Z}\t\n\x0B\f\r\x{85}]*([+-]?[0-9]+)[\p{Z}\t\n\x0B\f\r\x{85}]*$', 1) AS BIGINT), 0) AS income, (method = 'GET' AND o = 'forbidden') AS is_banned, ts AS time_of_day, path AS requested_file FROM cl WHERE method IN ('GET','POST','PUT','DELETE','PATCH','OPTIONS','CONNECT','TRACE')
