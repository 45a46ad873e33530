WITH prof AS (SELECT a.client_id, a.gender, a.age, a.income_range_id, i.client_ip, i.country FROM client_accounts a LEFT JOIN client_ips i ON i.ip_id = a.ip_id), cnt AS (SELECT client_id, count(*)::BIGINT AS total_requests FROM client_requests GROUP BY client_id), ds AS (SELECT p.client_id, p.country, p.gender, coalesce(c.total_requests, 0)::BIGINT AS total_requests, p.income_range_id::INT AS label FROM prof p LEFT JOIN cnt c ON c.client_id = p.client_id WHERE p.income_range_id IS NOT NULL), cc AS (SELECT label, count(*) AS nc FROM ds GROUP BY label), tot AS (SELECT sum(nc) AS n, ceil(0.2 * sum(nc))::BIGINT AS nt FROM cc), q1 AS (SELECT label, nc, (nc * nt) // n AS base, (nc * nt) % n AS rem, nt FROM cc, tot), q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rr, nt - sum(base) OVER () AS leftover FROM q1), quota AS (SELECT label, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS qt FROM q2), sp AS (SELECT d.client_id, d.label, row_number() OVER (PARTITION BY d.label ORDER BY md5('42:' || CAST(d.client_id AS VARCHAR)), d.client_id) <= q.qt AS is_test FROM ds d JOIN quota q USING (label)) SELECT client_id, label, is_test FROM sp
