-- Top 6 movies for rating users without a user vector, from the last rating of each movie they rated.
-- DuckDB SQL over the input tables registered as views under their names.
WITH last AS (
  SELECT user_id, movie_id, arg_max(rating, (received_at, rating_id)) AS rating
  FROM movie_ratings
  WHERE movie_id IS NOT NULL AND isfinite(rating) AND user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_vectors)
  GROUP BY ALL
), scores AS (
  SELECT l.user_id, j.movie_id AS item_id, sum(l.rating * list_dot_product(i.features::DOUBLE[], j.features::DOUBLE[])) AS score
  FROM last l JOIN item_vectors i USING (movie_id) CROSS JOIN item_vectors j
  GROUP BY ALL
)
SELECT user_id, item_id, score, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
FROM scores QUALIFY rank <= 6
