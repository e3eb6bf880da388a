-- Each user's current rating of each movie: the one made last.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS item_id, rating, rating_id, created_at
FROM (SELECT DISTINCT * FROM movie_ratings)
WHERE rating IS NOT NULL AND user_id BETWEEN -2147483648 AND 2147483647 AND movie_id BETWEEN -2147483648 AND 2147483647
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY coalesce(created_at, received_at) DESC, received_at DESC, rating_id DESC) = 1
