WITH valid AS (
  SELECT path, detection_id, embedding FROM record_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
q AS (SELECT embedding AS qv, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS qn
      FROM valid ORDER BY path, detection_id LIMIT 1)
SELECT v.path, v.detection_id, list_sum(list_transform(list_zip(v.embedding, q.qv), lambda z: z[1]::DOUBLE * z[2]::DOUBLE))
         / (CASE WHEN sqrt(list_sum(list_transform(v.embedding, lambda x: x::DOUBLE * x::DOUBLE))) = 0 THEN 1
                 ELSE sqrt(list_sum(list_transform(v.embedding, lambda x: x::DOUBLE * x::DOUBLE))) END)
         / (q.qn + 1e-12) AS score
FROM valid v, q WHERE len(v.embedding) = len(q.qv)
