WITH corpus AS (SELECT name, coalesce(content, '') AS html FROM site_objects WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')), links AS (SELECT name, unnest(regexp_extract_all(html, '(?i)href="([^"]+)"', 1)) AS href FROM corpus), known AS (SELECT name AS href FROM corpus), pairs AS (SELECT name, href, count(*) AS occ FROM links GROUP BY ALL), m AS (SELECT p.*, k.href IS NOT NULL AS ex FROM pairs p LEFT JOIN known k ON k.href = p.href), per AS (SELECT name, sum(occ) AS links, count(*) AS distinct_targets, sum(CASE WHEN href = name THEN occ ELSE 0 END) AS self_links, sum(CASE WHEN NOT ex THEN occ ELSE 0 END) AS dead_links, sum(CASE WHEN ex AND href <> name THEN 1 ELSE 0 END) AS edges FROM m GROUP BY name) SELECT c.name, coalesce(links,0)::BIGINT AS links, coalesce(distinct_targets,0)::BIGINT AS distinct_targets, coalesce(self_links,0)::BIGINT AS self_links, coalesce(dead_links,0)::BIGINT AS dead_links, coalesce(edges,0)::BIGINT AS edges FROM corpus c LEFT JOIN per USING (name)
