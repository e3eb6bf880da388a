-- The rank of each user's last liked movie when only their other movies speak for them.
-- DuckDB SQL over the input tables registered as views under their names.
WITH last AS (
  SELECT user_id, movie_id, features::DOUBLE[] AS features, arg_max({'rating': rating, 'at': (received_at, rating_id)}, (received_at, rating_id)) AS r
  FROM movie_ratings JOIN item_vectors USING (movie_id) WHERE user_id IS NOT NULL AND isfinite(rating)
  GROUP BY ALL
), hidden AS (
  SELECT user_id, arg_max(movie_id, r['at']) AS item_id FROM last WHERE r.rating > 2.5 GROUP BY user_id
), scores AS (
  SELECT h.user_id, h.item_id, j.movie_id, sum(l.r.rating * list_dot_product(l.features, j.features::DOUBLE[])) AS score
  FROM hidden h JOIN last l ON l.user_id = h.user_id AND l.movie_id <> h.item_id CROSS JOIN item_vectors j
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM scores
)
SELECT user_id, item_id, score, rank FROM ranked WHERE movie_id = item_id
