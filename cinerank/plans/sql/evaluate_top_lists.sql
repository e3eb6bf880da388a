-- Precision, recall and hit rate of every user's top 6 against the movies they rated above 2.5.
-- DuckDB SQL over the input tables registered as views under their names.
WITH liked AS (
  SELECT DISTINCT user_id, movie_id FROM movie_ratings JOIN user_vectors USING (user_id) JOIN item_vectors USING (movie_id)
  WHERE isfinite(rating) AND rating > 2.5
), lists AS (
  SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) DESC, movie_id) AS rank
  FROM user_vectors u CROSS JOIN item_vectors i QUALIFY rank <= 6
), counted AS (
  SELECT user_id, count(*) AS liked, count(rank) AS hits FROM liked LEFT JOIN lists USING (user_id, movie_id) GROUP BY user_id
)
SELECT count(*) AS users, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits, avg(hits / least(6, (SELECT count(*) FROM item_vectors))) AS precision,
  avg(hits / liked) AS recall, avg(CAST(hits > 0 AS INTEGER)) AS hit_rate
FROM counted
