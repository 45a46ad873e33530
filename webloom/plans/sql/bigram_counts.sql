WITH corpus AS (SELECT name, coalesce(content, '') AS html FROM site_objects WHERE starts_with(name, 'graph/') AND ends_with(name, '.html')), parts AS (SELECT name, string_split(html, chr(10)) AS p FROM corpus), raw_lines AS (SELECT name, unnest(p) AS line, generate_subscripts(p, 1) AS i, len(p) AS n FROM parts), lines AS (SELECT name, i::INT AS line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line FROM raw_lines WHERE NOT (i = n AND line = '')), tokens AS (SELECT name, line_no, regexp_extract_all(lower(line), '[\p{L}\p{N}_]+') AS words FROM lines), bigrams AS (SELECT name, line_no, unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS bigram FROM tokens) SELECT bigram, count(*)::BIGINT AS n FROM bigrams GROUP BY bigram
