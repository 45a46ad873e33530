WITH corpus AS (SELECT name, coalesce(content, '') AS html FROM site_objects WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')), parts AS (SELECT name, string_split(html, chr(10)) AS p FROM corpus), raw_lines AS (SELECT name, unnest(p) AS line, generate_subscripts(p, 1) AS i, len(p) AS n FROM parts), lines AS (SELECT name, i::INT AS line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM raw_lines WHERE NOT (i = n AND line = '')), line_links AS (SELECT name, unnest(regexp_extract_all(line, '(?i)href="([^"]+)"', 1)) AS href FROM lines), c AS (SELECT href, count(*)::BIGINT AS n FROM line_links GROUP BY href) SELECT row_number() OVER (ORDER BY n DESC, href)::INT AS rank, href, n FROM c ORDER BY n DESC, href LIMIT 5
