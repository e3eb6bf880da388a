-- Every user's top 6 items as flat ranked rows.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT user_id, item_id, score, rank FROM (
  SELECT u.user_id, i.movie_id AS item_id, CAST(u.features[1] AS DOUBLE) * CAST(i.features[1] AS DOUBLE) + CAST(u.features[2] AS DOUBLE) * CAST(i.features[2] AS DOUBLE) + CAST(u.features[3] AS DOUBLE) * CAST(i.features[3] AS DOUBLE) + CAST(u.features[4] AS DOUBLE) * CAST(i.features[4] AS DOUBLE) + CAST(u.features[5] AS DOUBLE) * CAST(i.features[5] AS DOUBLE) + CAST(u.features[6] AS DOUBLE) * CAST(i.features[6] AS DOUBLE) + CAST(u.features[7] AS DOUBLE) * CAST(i.features[7] AS DOUBLE) + CAST(u.features[8] AS DOUBLE) * CAST(i.features[8] AS DOUBLE) + CAST(u.features[9] AS DOUBLE) * CAST(i.features[9] AS DOUBLE) + CAST(u.features[10] AS DOUBLE) * CAST(i.features[10] AS DOUBLE) AS score,
         CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY CAST(u.features[1] AS DOUBLE) * CAST(i.features[1] AS DOUBLE) + CAST(u.features[2] AS DOUBLE) * CAST(i.features[2] AS DOUBLE) + CAST(u.features[3] AS DOUBLE) * CAST(i.features[3] AS DOUBLE) + CAST(u.features[4] AS DOUBLE) * CAST(i.features[4] AS DOUBLE) + CAST(u.features[5] AS DOUBLE) * CAST(i.features[5] AS DOUBLE) + CAST(u.features[6] AS DOUBLE) * CAST(i.features[6] AS DOUBLE) + CAST(u.features[7] AS DOUBLE) * CAST(i.features[7] AS DOUBLE) + CAST(u.features[8] AS DOUBLE) * CAST(i.features[8] AS DOUBLE) + CAST(u.features[9] AS DOUBLE) * CAST(i.features[9] AS DOUBLE) + CAST(u.features[10] AS DOUBLE) * CAST(i.features[10] AS DOUBLE) DESC, i.movie_id) AS INTEGER) AS rank
  FROM user_vectors u CROSS JOIN item_vectors i) WHERE rank <= 6
