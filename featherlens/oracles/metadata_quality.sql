SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE filename IS NULL)::BIGINT AS null_filenames,
       true AS has_filename, true AS has_subreddit
FROM post_metadata
