-- The stored model, both sides, unchanged.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT 'user' AS side, user_id AS id, features FROM user_vectors
UNION ALL SELECT 'item' AS side, movie_id AS id, features FROM item_vectors
