SELECT path, det_index, token_index, text, round(confidence, 2) AS conf2 FROM ocr_tokens WHERE error IS NULL
