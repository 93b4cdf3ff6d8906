WITH words AS (
    SELECT path, regexp_extract(path, '/images/([^/]*)/', 1) AS subreddit,
           unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+')) AS term
    FROM ocr_tokens
    WHERE det_index IS NULL AND error IS NULL AND text IS NOT NULL
), counts AS (
    SELECT subreddit, term, count(*)::BIGINT AS occurrences, count(DISTINCT path)::BIGINT AS images
    FROM words WHERE term <> '' GROUP BY subreddit, term
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY occurrences DESC, term) AS rank FROM counts
)
SELECT subreddit, rank::INTEGER AS rank, term, occurrences, images FROM ranked WHERE rank <= 10
