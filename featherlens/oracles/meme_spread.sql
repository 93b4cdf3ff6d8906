WITH memes AS (
  SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS filename, content AS meme
  FROM image_files WHERE regexp_matches(path, '\.(jpg|jpeg|png)$') AND octet_length(content) > 0),
posts AS (
  SELECT filename, created_utc::BIGINT AS posted,
         lower(regexp_replace(subreddit, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS grp
  FROM post_metadata WHERE regexp_full_match(created_utc, '[0-9]{1,10}')),
firsts AS (SELECT meme, grp, min(posted) AS posted FROM memes JOIN posts USING (filename) WHERE grp <> '' GROUP BY ALL),
origins AS (SELECT meme, grp AS origin, posted AS start FROM firsts
            QUALIFY row_number() OVER (PARTITION BY meme ORDER BY posted, grp) = 1)
SELECT origin, grp AS taker, count(*) AS memes, median(posted - start) / 86400 AS median_days
FROM firsts JOIN origins USING (meme) WHERE grp <> origin GROUP BY ALL
