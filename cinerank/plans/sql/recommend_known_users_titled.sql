-- Known-user recommendations with title and release year.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT k.request_id, k.user_id, k.item_id, k.score, k.rank, m.title, m.release_year
FROM (SELECT request_id, user_id, item_id, score, rank FROM (
  SELECT q.request_id, q.user_id, i.movie_id AS item_id, CAST(u.features[1] AS DOUBLE) * CAST(i.features[1] AS DOUBLE) + CAST(u.features[2] AS DOUBLE) * CAST(i.features[2] AS DOUBLE) + CAST(u.features[3] AS DOUBLE) * CAST(i.features[3] AS DOUBLE) + CAST(u.features[4] AS DOUBLE) * CAST(i.features[4] AS DOUBLE) + CAST(u.features[5] AS DOUBLE) * CAST(i.features[5] AS DOUBLE) + CAST(u.features[6] AS DOUBLE) * CAST(i.features[6] AS DOUBLE) + CAST(u.features[7] AS DOUBLE) * CAST(i.features[7] AS DOUBLE) + CAST(u.features[8] AS DOUBLE) * CAST(i.features[8] AS DOUBLE) + CAST(u.features[9] AS DOUBLE) * CAST(i.features[9] AS DOUBLE) + CAST(u.features[10] AS DOUBLE) * CAST(i.features[10] AS DOUBLE) AS score, q.n,
         CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY CAST(u.features[1] AS DOUBLE) * CAST(i.features[1] AS DOUBLE) + CAST(u.features[2] AS DOUBLE) * CAST(i.features[2] AS DOUBLE) + CAST(u.features[3] AS DOUBLE) * CAST(i.features[3] AS DOUBLE) + CAST(u.features[4] AS DOUBLE) * CAST(i.features[4] AS DOUBLE) + CAST(u.features[5] AS DOUBLE) * CAST(i.features[5] AS DOUBLE) + CAST(u.features[6] AS DOUBLE) * CAST(i.features[6] AS DOUBLE) + CAST(u.features[7] AS DOUBLE) * CAST(i.features[7] AS DOUBLE) + CAST(u.features[8] AS DOUBLE) * CAST(i.features[8] AS DOUBLE) + CAST(u.features[9] AS DOUBLE) * CAST(i.features[9] AS DOUBLE) + CAST(u.features[10] AS DOUBLE) * CAST(i.features[10] AS DOUBLE) DESC, i.movie_id) AS INTEGER) AS rank
  FROM (SELECT request_id, user_id, COALESCE(n, 6) AS n FROM user_requests
WHERE COALESCE(n, 6) >= 1 AND user_id BETWEEN -2147483648 AND 2147483647) q JOIN user_vectors u ON q.user_id = u.user_id CROSS JOIN item_vectors i) WHERE rank <= n) k LEFT JOIN movies m ON k.item_id = m.movie_id
