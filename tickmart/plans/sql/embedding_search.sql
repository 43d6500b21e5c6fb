-- the ten most similar other vectors of each vector, by the cosine of all pairs
WITH vectors AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
pairs AS (
  SELECT a.vec_id, b.vec_id AS match_id, list_cosine_similarity(a.v, b.v) AS similarity
  FROM vectors a JOIN vectors b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
),
ranked AS (
  SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity / 1e-9) DESC, match_id) AS rank,
         match_id, similarity
  FROM pairs
)
SELECT vec_id, rank, match_id, similarity FROM ranked WHERE rank <= 10
