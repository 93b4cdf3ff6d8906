WITH inner_parts AS (
  SELECT string_split(regexp_extract(path, '/images/(.*)$', 1), '/') AS parts
  FROM image_files WHERE strpos(path, '/images/') > 0),
dirs AS (SELECT DISTINCT unnest(parts[1:len(parts) - 1]) AS dir_name FROM inner_parts),
c1 AS (SELECT dir_name, replace(replace(replace(dir_name, ' (1)', ''), ' (2)', ''), ' (3)', '') AS n FROM dirs),
c2 AS (SELECT dir_name, regexp_replace(n, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS n FROM c1),
c3 AS (SELECT dir_name, CASE WHEN ends_with(n, '_fil') THEN n[1:len(n) - 4] ELSE n END AS n FROM c2)
SELECT dir_name, CASE WHEN n = 'blackpeopletwittere' THEN 'blackpeopletwitter' ELSE n END AS group_name FROM c3
