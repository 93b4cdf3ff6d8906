SELECT path, detection_id, model_name, embedding FROM record_embeddings
WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
