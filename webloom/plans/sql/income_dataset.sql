WITH prof AS (SELECT a.client_id, a.gender, a.age, a.income_range_id, i.client_ip, i.country FROM client_accounts a LEFT JOIN client_ips i ON i.ip_id = a.ip_id), cnt AS (SELECT client_id, count(*)::BIGINT AS total_requests FROM client_requests GROUP BY client_id), ds AS (SELECT p.client_id, p.country, p.gender, coalesce(c.total_requests, 0)::BIGINT AS total_requests, p.income_range_id::INT AS label FROM prof p LEFT JOIN cnt c ON c.client_id = p.client_id WHERE p.income_range_id IS NOT NULL) SELECT * FROM ds
