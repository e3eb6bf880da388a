-- Each user's 6 highest-rated rows, ties to the lower movie id.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT user_id, item_id, rating, rank FROM (
  SELECT user_id, item_id, rating, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT rating_id, user_id, movie_id AS item_id, rating
FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)) WHERE rank <= 6
