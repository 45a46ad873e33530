WITH prof AS (SELECT a.client_id, a.gender, a.age, a.income_range_id, i.client_ip, i.country FROM client_accounts a LEFT JOIN client_ips i ON i.ip_id = a.ip_id), cnt AS (SELECT client_id, count(*)::BIGINT AS total_requests FROM client_requests GROUP BY client_id), ds AS (SELECT p.client_id, p.country, p.gender, coalesce(c.total_requests, 0)::BIGINT AS total_requests, p.income_range_id::INT AS label FROM prof p LEFT JOIN cnt c ON c.client_id = p.client_id WHERE p.income_range_id IS NOT NULL), cats AS (SELECT 'country' AS col, country AS v FROM ds WHERE country IS NOT NULL UNION SELECT 'gender', gender FROM ds WHERE gender IS NOT NULL), kept AS (SELECT col, v, regexp_replace(col || '_' || v, '[^\p{L}\p{N}_]+', '_', 'g') AS feature FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY v) AS r FROM cats) WHERE r > 1), oh AS (SELECT d.client_id, k.feature, CASE WHEN (k.col = 'country' AND d.country = k.v) OR (k.col = 'gender' AND d.gender = k.v) THEN 1.0 ELSE 0.0 END::DOUBLE AS value FROM ds d, kept k UNION ALL SELECT client_id, 'total_requests', total_requests::DOUBLE FROM ds), st AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS s FROM oh GROUP BY feature), z AS (SELECT o.client_id, o.feature, CASE WHEN s = 0 THEN 0.0 ELSE (value - m) / s END AS value FROM oh o JOIN st USING (feature)), cc AS (SELECT label, count(*) AS nc FROM ds GROUP BY label), tot AS (SELECT sum(nc) AS n, ceil(0.2 * sum(nc))::BIGINT AS nt FROM cc), q1 AS (SELECT label, nc, (nc * nt) // n AS base, (nc * nt) % n AS rem, nt FROM cc, tot), q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rr, nt - sum(base) OVER () AS leftover FROM q1), quota AS (SELECT label, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS qt FROM q2), sp AS (SELECT d.client_id, d.label, row_number() OVER (PARTITION BY d.label ORDER BY md5('42:' || CAST(d.client_id AS VARCHAR)), d.client_id) <= q.qt AS is_test FROM ds d JOIN quota q USING (label)), tr AS (SELECT z.* , s.label FROM z JOIN sp s USING (client_id) WHERE NOT s.is_test), te AS (SELECT z.*, s.label FROM z JOIN sp s USING (client_id) WHERE s.is_test), d AS (SELECT te.client_id AS tid, tr.client_id AS rid, round(sum((te.value - tr.value) * (te.value - tr.value)), 9) AS d2 FROM te JOIN tr ON te.feature = tr.feature GROUP BY ALL), nn AS (SELECT tid, rid FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY d2, rid) AS r FROM d) WHERE r <= 7), votes AS (SELECT nn.tid, l.label, count(*) AS c FROM nn JOIN (SELECT DISTINCT client_id, label FROM tr) l ON l.client_id = nn.rid GROUP BY ALL), pred AS (SELECT tid AS client_id, label AS prediction FROM (SELECT *, row_number() OVER (PARTITION BY tid ORDER BY c DESC, label) AS r FROM votes) WHERE r = 1), ki AS (SELECT t.client_id, t.label::INT AS label, p.prediction::INT AS prediction FROM (SELECT DISTINCT client_id, label FROM te) t JOIN pred p USING (client_id)), labs AS (SELECT DISTINCT label FROM ds) SELECT a.label::INT AS true_label, b.label::INT AS pred_label, (SELECT count(*) FROM ki WHERE ki.label = a.label AND ki.prediction = b.label)::BIGINT AS n FROM labs a, labs b
