WITH prof AS (SELECT a.client_id, a.gender, a.age, a.income_range_id, i.client_ip, i.country FROM client_accounts a LEFT JOIN client_ips i ON i.ip_id = a.ip_id) SELECT * FROM prof
