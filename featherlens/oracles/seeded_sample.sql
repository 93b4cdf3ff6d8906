SELECT (row_number() OVER (ORDER BY md5('42:' || path), path))::INT AS rank, path
FROM image_files ORDER BY md5('42:' || path), path LIMIT 5
