SELECT filename, post_title, score, num_comments, upvote_ratio, created_utc, author FROM post_metadata
