-- Item vectors with their 1-based position in item id order.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER) AS pos, movie_id AS item_id, features FROM item_vectors
