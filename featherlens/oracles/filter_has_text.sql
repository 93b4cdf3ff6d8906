WITH texts AS (
  SELECT path, det_index,
         coalesce(string_agg(text, ' ' ORDER BY token_index NULLS FIRST, text NULLS FIRST, confidence NULLS FIRST) FILTER (WHERE error IS NULL), '') AS text
  FROM ocr_tokens GROUP BY path, det_index)
SELECT path, det_index, text FROM texts
WHERE NOT regexp_matches(text, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
