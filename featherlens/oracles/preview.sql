SELECT path, length FROM image_files WHERE regexp_matches(path, '\.(jpg|jpeg|png)$') ORDER BY path LIMIT 50
