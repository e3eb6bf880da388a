-- Dot product of every ordered pair of items, self-pairs included.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT a.movie_id AS item_id, b.movie_id AS other_item_id, CAST(a.features[1] AS DOUBLE) * CAST(b.features[1] AS DOUBLE) + CAST(a.features[2] AS DOUBLE) * CAST(b.features[2] AS DOUBLE) + CAST(a.features[3] AS DOUBLE) * CAST(b.features[3] AS DOUBLE) + CAST(a.features[4] AS DOUBLE) * CAST(b.features[4] AS DOUBLE) + CAST(a.features[5] AS DOUBLE) * CAST(b.features[5] AS DOUBLE) + CAST(a.features[6] AS DOUBLE) * CAST(b.features[6] AS DOUBLE) + CAST(a.features[7] AS DOUBLE) * CAST(b.features[7] AS DOUBLE) + CAST(a.features[8] AS DOUBLE) * CAST(b.features[8] AS DOUBLE) + CAST(a.features[9] AS DOUBLE) * CAST(b.features[9] AS DOUBLE) + CAST(a.features[10] AS DOUBLE) * CAST(b.features[10] AS DOUBLE) AS score
FROM item_vectors a CROSS JOIN item_vectors b
