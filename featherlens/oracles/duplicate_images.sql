WITH h AS (SELECT path, md5(content) AS content_md5 FROM image_files WHERE octet_length(content) > 0),
g AS (SELECT content_md5, count(*) AS copies, min(path) AS first_path FROM h GROUP BY content_md5 HAVING count(*) >= 2)
SELECT h.path, h.content_md5, g.copies::BIGINT AS copies, g.first_path FROM h JOIN g USING (content_md5)
