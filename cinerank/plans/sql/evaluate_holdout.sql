-- Scored rows, MSE and RMSE of the stored model on the keyed 20% test part.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT count(*) AS scored, avg((rating - prediction) * (rating - prediction)) AS mse,
  sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM (SELECT *, (h * h) % 1000003 % 10000 < 8000 AS is_train
FROM (SELECT *, ((rating_id % 1000003 + 1000003) % 1000003 * 92821 + 7856) % 1000003 AS h FROM (SELECT r.rating_id, r.user_id, r.item_id, r.rating, CAST(u.features[1] AS DOUBLE) * CAST(i.features[1] AS DOUBLE) + CAST(u.features[2] AS DOUBLE) * CAST(i.features[2] AS DOUBLE) + CAST(u.features[3] AS DOUBLE) * CAST(i.features[3] AS DOUBLE) + CAST(u.features[4] AS DOUBLE) * CAST(i.features[4] AS DOUBLE) + CAST(u.features[5] AS DOUBLE) * CAST(i.features[5] AS DOUBLE) + CAST(u.features[6] AS DOUBLE) * CAST(i.features[6] AS DOUBLE) + CAST(u.features[7] AS DOUBLE) * CAST(i.features[7] AS DOUBLE) + CAST(u.features[8] AS DOUBLE) * CAST(i.features[8] AS DOUBLE) + CAST(u.features[9] AS DOUBLE) * CAST(i.features[9] AS DOUBLE) + CAST(u.features[10] AS DOUBLE) * CAST(i.features[10] AS DOUBLE) AS prediction
FROM (SELECT rating_id, user_id, movie_id AS item_id, rating
FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL) r JOIN user_vectors u ON r.user_id = u.user_id JOIN item_vectors i ON r.item_id = i.movie_id))) WHERE NOT is_train
