WITH prof AS (SELECT a.client_id, a.gender, a.age, a.income_range_id, i.client_ip, i.country FROM client_accounts a LEFT JOIN client_ips i ON i.ip_id = a.ip_id), rows AS (SELECT client_id, client_ip, country FROM prof WHERE client_ip IS NOT NULL AND country IS NOT NULL), enc AS (SELECT client_id, client_ip, country, (dense_rank() OVER (ORDER BY client_ip) - 1)::INT AS ip_code, (dense_rank() OVER (ORDER BY country) - 1)::INT AS country_code FROM rows), o AS (SELECT client_id, row_number() OVER (ORDER BY md5('42:' || CAST(client_id AS VARCHAR)), client_id) AS r, count(*) OVER () AS n FROM enc) SELECT client_id, r <= ceil(0.2 * n) AS is_test FROM o
