WITH cnt AS (SELECT client_id, count(*)::BIGINT AS total_requests FROM client_requests GROUP BY client_id) SELECT * FROM cnt
