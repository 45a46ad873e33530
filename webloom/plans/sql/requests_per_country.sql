WITH prof AS (SELECT a.client_id, a.gender, a.age, a.income_range_id, i.client_ip, i.country FROM client_accounts a LEFT JOIN client_ips i ON i.ip_id = a.ip_id), cnt AS (SELECT client_id, count(*)::BIGINT AS total_requests FROM client_requests GROUP BY client_id) SELECT p.country, count(*)::BIGINT AS clients, coalesce(sum(c.total_requests), 0)::BIGINT AS requests, count(p.income_range_id)::BIGINT AS known_income FROM prof p LEFT JOIN cnt c ON c.client_id = p.client_id GROUP BY p.country
