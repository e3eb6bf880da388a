-- For each catalogue movie with a vector, the 100 best users who have not rated it.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT i.movie_id AS item_id, u.user_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score,
  CAST(row_number() OVER (PARTITION BY i.movie_id ORDER BY score DESC, u.user_id) AS INTEGER) AS rank
FROM item_vectors i SEMI JOIN movies m ON i.movie_id = m.movie_id CROSS JOIN user_vectors u
  ANTI JOIN movie_ratings r ON r.movie_id = i.movie_id AND r.user_id = u.user_id
QUALIFY rank <= 100
