WITH images AS (
  SELECT path, regexp_extract(path, '([^/]+\.(jpg|jpeg|png))$', 1) AS filename
  FROM image_files WHERE regexp_matches(path, '\.(jpg|jpeg|png)$')),
read AS (
  SELECT path, CASE WHEN count(error) = 0 THEN string_agg(text, ' ' ORDER BY token_index NULLS FIRST, text NULLS FIRST) END AS said
  FROM ocr_tokens WHERE det_index IS NULL GROUP BY path),
posts AS (
  SELECT DISTINCT i.path, r.said, m.* EXCLUDE (subreddit)
  FROM images i JOIN post_metadata m USING (filename) LEFT JOIN read r USING (path)
  WHERE regexp_full_match(m.created_utc, '[0-9]{1,10}')),
words AS (
  SELECT date_trunc('week', DATE '1970-01-01' + (created_utc::BIGINT // 86400)::INT)::DATE AS week,
         list_distinct(regexp_split_to_array(lower(concat_ws(' ', said, post_title)),
           '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS words
  FROM posts),
weeks AS (SELECT week, count(*) AS total FROM words GROUP BY week),
counts AS (SELECT week, word, count(*) AS posts FROM (SELECT week, unnest(words) AS word FROM words) WHERE word <> '' GROUP BY ALL),
rises AS (
  SELECT c.week, c.word, c.posts, c.posts / w.total AS share, c.posts / w.total - coalesce(p.posts, 0) / b.total AS rise
  FROM counts c JOIN weeks w ON w.week = c.week JOIN weeks b ON b.week = c.week - 7
  LEFT JOIN counts p ON p.week = c.week - 7 AND p.word = c.word)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY round(rise, 9) DESC, word)::INT AS rank, word, posts, share, rise
FROM rises WHERE round(rise, 9) > 0 QUALIFY rank <= 10
