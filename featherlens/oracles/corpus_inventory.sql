SELECT regexp_extract(path, '/images/([^/]*)/', 1) AS subreddit, count(*)::BIGINT AS n_images
FROM image_files WHERE regexp_matches(lower(path), '\.(jpg|jpeg|png)$') GROUP BY 1
