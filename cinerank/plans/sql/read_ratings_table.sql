-- Usable feed rows (all three fields present, 32-bit ids) as typed ratings.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT user_id, item_id, rating FROM (SELECT rating_id, CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS item_id, rating
FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND user_id BETWEEN -2147483648 AND 2147483647 AND movie_id BETWEEN -2147483648 AND 2147483647)
