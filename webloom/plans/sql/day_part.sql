WITH req AS (SELECT DISTINCT ON (request_id) * FROM request_records ORDER BY request_id) SELECT request_id, ts, CASE WHEN hour(ts) < 12 THEN 'morning' WHEN hour(ts) < 18 THEN 'afternoon' ELSE 'evening' END AS day_part FROM req
