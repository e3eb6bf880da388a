-- Preferences resolved to model items, the last rating of a repeated movie winning.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT a.request_id, a.item_id, a.rating, i.features FROM (SELECT p.request_id, p.item_id, arg_max(p.rating, p.pos) AS rating
FROM (SELECT request_id, CAST(pos AS INTEGER) AS pos, item_id, rating FROM (SELECT request_id, visitor_id, n, stripped, pos, len(parts) AS nparts,
       CASE WHEN regexp_full_match(regexp_replace(parts[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(parts[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS BIGINT) END AS item_id, CASE WHEN regexp_full_match(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS rating
FROM (SELECT request_id, visitor_id, n, stripped, generate_subscripts(elems, 1) AS pos, string_split(unnest(elems), ':') AS parts
      FROM (SELECT request_id, visitor_id, n, string_split(regexp_replace(prefs, ',+$', ''), ',') AS elems, regexp_replace(prefs, ',+$', '') AS stripped
FROM visitor_requests WHERE prefs IS NOT NULL)))
WHERE request_id NOT IN (SELECT request_id FROM (SELECT request_id, visitor_id, n, string_split(regexp_replace(prefs, ',+$', ''), ',') AS elems, regexp_replace(prefs, ',+$', '') AS stripped
FROM visitor_requests WHERE prefs IS NOT NULL) WHERE stripped = ''
UNION SELECT request_id FROM (SELECT request_id, visitor_id, n, stripped, pos, len(parts) AS nparts,
       CASE WHEN regexp_full_match(regexp_replace(parts[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(parts[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS BIGINT) END AS item_id, CASE WHEN regexp_full_match(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS rating
FROM (SELECT request_id, visitor_id, n, stripped, generate_subscripts(elems, 1) AS pos, string_split(unnest(elems), ':') AS parts
      FROM (SELECT request_id, visitor_id, n, string_split(regexp_replace(prefs, ',+$', ''), ',') AS elems, regexp_replace(prefs, ',+$', '') AS stripped
FROM visitor_requests WHERE prefs IS NOT NULL))) WHERE nparts < 2 OR item_id IS NULL OR rating IS NULL)
UNION ALL SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(item_ids[pos] AS BIGINT) AS item_id, CAST(item_ratings[pos] AS DOUBLE) AS rating
FROM (SELECT *, generate_subscripts(item_ids, 1) AS pos FROM visitor_requests WHERE prefs IS NULL AND item_ids IS NOT NULL AND item_ratings IS NOT NULL AND len(item_ids) > 0
  AND len(item_ids) = len(item_ratings) AND NOT list_contains(list_transform(item_ids, lambda x: x IS NULL), true)
  AND NOT list_contains(list_transform(item_ratings, lambda x: x IS NULL), true))) p GROUP BY p.request_id, p.item_id) a JOIN item_vectors i ON a.item_id = i.movie_id
