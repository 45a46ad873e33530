WITH counted AS (SELECT date_trunc('hour', ts) AS h, count(*) AS n FROM (SELECT DISTINCT request_id, ts FROM request_records) GROUP BY 1), hours AS (SELECT unnest(generate_series((SELECT min(h) FROM counted), (SELECT max(h) FROM counted), INTERVAL 1 HOUR)) AS hour_start), filled AS (SELECT hour_start, coalesce(n, 0) AS requests FROM hours LEFT JOIN counted ON h = hour_start), usual AS (SELECT *, CAST(median(requests) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS DOUBLE) AS expected FROM filled), spread AS (SELECT median(abs(requests - expected)) AS s FROM usual) SELECT hour_start, requests, expected, CASE WHEN s <> 0 THEN 0.6745 * (requests - expected) / s END AS score, CASE WHEN s <> 0 THEN abs(0.6745 * (requests - expected) / s) > 3.5 ELSE requests <> expected END AS is_unusual FROM usual, spread
