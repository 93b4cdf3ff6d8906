SELECT path, det_index, face_index,
       CASE WHEN emotions IS NULL OR cardinality(emotions) = 0 THEN NULL
            ELSE map_keys(emotions)[list_position(map_values(emotions), list_max(map_values(emotions)))] END AS dominant_emotion
FROM face_scores
