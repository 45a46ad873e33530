WITH logged AS (
  SELECT DISTINCT request_id, client_ip, path, ts FROM request_records
  WHERE method IN ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'OPTIONS', 'CONNECT', 'TRACE')
)
SELECT r.request_id, arg_max(l.client_id, (l.login_ts, l.login_id)) AS client_id, r.path AS requested_file, r.ts
FROM logged r LEFT JOIN client_logins l
  ON l.client_ip = r.client_ip AND l.login_ts <= r.ts AND (l.logout_ts IS NULL OR l.logout_ts > r.ts)
GROUP BY r.request_id, r.path, r.ts
