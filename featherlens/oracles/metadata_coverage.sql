WITH imgs AS (
  SELECT regexp_extract(path, '([^/]+\.(jpg|jpeg|png))$', 1) AS filename
  FROM image_files WHERE regexp_matches(path, '\.(jpg|jpeg|png)$')),
names AS (SELECT DISTINCT filename FROM post_metadata WHERE filename IS NOT NULL),
img_names AS (SELECT DISTINCT filename FROM imgs),
c AS (
  SELECT (SELECT count(*) FROM imgs) AS images,
         (SELECT count(*) FROM imgs WHERE filename IN (SELECT filename FROM names)) AS matched,
         (SELECT count(*) FROM post_metadata) AS metadata_rows,
         (SELECT count(*) FROM post_metadata WHERE filename IS NOT NULL AND filename NOT IN (SELECT filename FROM img_names)) AS orphan_rows,
         (SELECT count(*) FROM post_metadata WHERE filename IS NULL) AS null_filename_rows,
         (SELECT count(*) FROM (SELECT filename FROM post_metadata WHERE filename IS NOT NULL GROUP BY filename HAVING count(*) >= 2)) AS repeated_filenames)
SELECT images::BIGINT AS images, matched::BIGINT AS matched, (images - matched)::BIGINT AS unmatched,
       metadata_rows::BIGINT AS metadata_rows, orphan_rows::BIGINT AS orphan_rows,
       null_filename_rows::BIGINT AS null_filename_rows, repeated_filenames::BIGINT AS repeated_filenames
FROM c
