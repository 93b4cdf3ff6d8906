WITH imgs AS (SELECT path FROM image_files WHERE regexp_matches(path, '\.(jpg|jpeg|png)$')),
t AS (SELECT path,
             list({'text': text, 'conf': confidence} ORDER BY token_index NULLS FIRST, text NULLS FIRST, confidence NULLS FIRST) FILTER (WHERE error IS NULL) AS tokens,
             string_agg(text, ' ' ORDER BY token_index NULLS FIRST, text NULLS FIRST, confidence NULLS FIRST) FILTER (WHERE error IS NULL) AS text,
             min(error) AS error
      FROM ocr_tokens WHERE det_index IS NULL GROUP BY path)
SELECT i.path, coalesce(t.tokens, []) AS tokens, coalesce(t.text, '') AS text, t.error
FROM imgs i LEFT JOIN t USING (path)
