-- Positions of well-formed API preference arrays, one row each.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(item_ids[pos] AS BIGINT) AS item_id, CAST(item_ratings[pos] AS DOUBLE) AS rating
FROM (SELECT *, generate_subscripts(item_ids, 1) AS pos FROM visitor_requests WHERE prefs IS NULL AND item_ids IS NOT NULL AND item_ratings IS NOT NULL AND len(item_ids) > 0
  AND len(item_ids) = len(item_ratings) AND NOT list_contains(list_transform(item_ids, lambda x: x IS NULL), true)
  AND NOT list_contains(list_transform(item_ratings, lambda x: x IS NULL), true))
