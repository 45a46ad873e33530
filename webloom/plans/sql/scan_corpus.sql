WITH corpus AS (SELECT name, coalesce(content, '') AS html FROM site_objects WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')) SELECT name, html FROM corpus
