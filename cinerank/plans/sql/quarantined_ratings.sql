-- Feed rows the model cannot use, with the first failing reason.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT rating_id, reason FROM (
  SELECT rating_id,
    CASE WHEN user_id IS NULL THEN 'null_user' WHEN movie_id IS NULL THEN 'null_item'
         WHEN rating IS NULL THEN 'null_rating'
         WHEN NOT (user_id BETWEEN -2147483648 AND 2147483647 AND movie_id BETWEEN -2147483648 AND 2147483647) THEN 'id_out_of_range'
    END AS reason
  FROM movie_ratings) WHERE reason IS NOT NULL
