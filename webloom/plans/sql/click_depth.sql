WITH RECURSIVE corpus AS (SELECT name, coalesce(content, '') AS html FROM site_objects WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')), links AS (SELECT name, unnest(regexp_extract_all(html, '(?i)href="([^"]+)"', 1)) AS href FROM corpus), edges AS (SELECT DISTINCT l.name AS src, l.href AS dst FROM links l JOIN corpus c ON l.href = c.name WHERE l.name <> l.href), steps AS (SELECT name, 0 AS clicks FROM corpus WHERE name = 'graph/0.html' UNION SELECT e.dst, s.clicks + 1 FROM steps s JOIN edges e ON e.src = s.name WHERE s.clicks < 50) SELECT c.name, CAST(min(s.clicks) AS INTEGER) AS clicks FROM corpus c LEFT JOIN steps s USING (name) GROUP BY c.name
