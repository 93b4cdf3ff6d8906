WITH imgs AS (
  SELECT path, regexp_extract(path, '/images/([^/]*)/', 1) AS subreddit,
         regexp_extract(path, '([^/]+\.(jpg|jpeg|png))$', 1) AS filename
  FROM image_files WHERE regexp_matches(path, '\.(jpg|jpeg|png)$'))
SELECT i.path, i.subreddit, i.filename, m.post_title, m.score, m.author
FROM imgs i LEFT JOIN post_metadata m ON i.filename = m.filename AND m.filename <> ''
