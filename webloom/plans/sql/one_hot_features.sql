WITH prof AS (SELECT a.client_id, a.gender, a.age, a.income_range_id, i.client_ip, i.country FROM client_accounts a LEFT JOIN client_ips i ON i.ip_id = a.ip_id), cnt AS (SELECT client_id, count(*)::BIGINT AS total_requests FROM client_requests GROUP BY client_id), ds AS (SELECT p.client_id, p.country, p.gender, coalesce(c.total_requests, 0)::BIGINT AS total_requests, p.income_range_id::INT AS label FROM prof p LEFT JOIN cnt c ON c.client_id = p.client_id WHERE p.income_range_id IS NOT NULL), cats AS (SELECT 'country' AS col, country AS v FROM ds WHERE country IS NOT NULL UNION SELECT 'gender', gender FROM ds WHERE gender IS NOT NULL), kept AS (SELECT col, v, regexp_replace(col || '_' || v, '[^\p{L}\p{N}_]+', '_', 'g') AS feature FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY v) AS r FROM cats) WHERE r > 1), oh AS (SELECT d.client_id, k.feature, CASE WHEN (k.col = 'country' AND d.country = k.v) OR (k.col = 'gender' AND d.gender = k.v) THEN 1.0 ELSE 0.0 END::DOUBLE AS value FROM ds d, kept k UNION ALL SELECT client_id, 'total_requests', total_requests::DOUBLE FROM ds) SELECT client_id, feature, value FROM oh
