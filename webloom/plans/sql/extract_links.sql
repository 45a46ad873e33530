WITH corpus AS (SELECT name, coalesce(content, '') AS html FROM site_objects WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')), links AS (SELECT name, unnest(regexp_extract_all(html, '(?i)href="([^"]+)"', 1)) AS href FROM corpus) SELECT name, href FROM links
