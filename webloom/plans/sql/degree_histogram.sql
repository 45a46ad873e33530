WITH corpus AS (SELECT name, coalesce(content, '') AS html FROM site_objects WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')), links AS (SELECT name, unnest(regexp_extract_all(html, '(?i)href="([^"]+)"', 1)) AS href FROM corpus), edges AS (SELECT DISTINCT l.name AS src, l.href AS dst FROM links l JOIN corpus c ON l.href = c.name WHERE l.name <> l.href), deg AS (SELECT c.name, coalesce(o.n, 0)::BIGINT AS out_degree, coalesce(i.n, 0)::BIGINT AS in_degree FROM corpus c LEFT JOIN (SELECT src, count(*) AS n FROM edges GROUP BY src) o ON o.src = c.name LEFT JOIN (SELECT dst, count(*) AS n FROM edges GROUP BY dst) i ON i.dst = c.name), long AS (SELECT 'out' AS direction, out_degree AS degree FROM deg UNION ALL SELECT 'in', in_degree FROM deg) SELECT direction, degree, count(*)::BIGINT AS pages FROM long GROUP BY ALL
