-- Top n items per answerable anonymous request, with worst-first position.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT request_id, visitor_id, item_id, score, rank, CAST(least(n, (SELECT count(*) FROM item_vectors)) - rank + 1 AS INTEGER) AS position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, item_id) AS INTEGER) AS rank FROM (SELECT a.request_id, a.visitor_id, a.n, s.item_id, s.score FROM (SELECT v.request_id, v.visitor_id, COALESCE(v.n, 6) AS n FROM visitor_requests v
WHERE v.request_id NOT IN (SELECT request_id FROM (SELECT request_id, visitor_id, reason FROM (
  SELECT request_id, visitor_id,
    CASE WHEN prefs IS NULL AND item_ids IS NULL THEN 'no_input'
         WHEN prefs IS NOT NULL AND request_id IN (SELECT request_id FROM (SELECT request_id, visitor_id, n, string_split(regexp_replace(prefs, ',+$', ''), ',') AS elems, regexp_replace(prefs, ',+$', '') AS stripped
FROM visitor_requests WHERE prefs IS NOT NULL) WHERE stripped = ''
UNION SELECT request_id FROM (SELECT request_id, visitor_id, n, stripped, pos, len(parts) AS nparts,
       CASE WHEN regexp_full_match(regexp_replace(parts[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(parts[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS BIGINT) END AS item_id, CASE WHEN regexp_full_match(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace(parts[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS rating
FROM (SELECT request_id, visitor_id, n, stripped, generate_subscripts(elems, 1) AS pos, string_split(unnest(elems), ':') AS parts
      FROM (SELECT request_id, visitor_id, n, string_split(regexp_replace(prefs, ',+$', ''), ',') AS elems, regexp_replace(prefs, ',+$', '') AS stripped
FROM visitor_requests WHERE prefs IS NOT NULL))) WHERE nparts < 2 OR item_id IS NULL OR rating IS NULL) THEN 'bad_text'
         WHEN prefs IS NULL AND NOT (prefs IS NULL AND item_ids IS NOT NULL AND item_ratings IS NOT NULL AND len(item_ids) > 0
  AND len(item_ids) = len(item_ratings) AND NOT list_contains(list_transform(item_ids, lambda x: x IS NULL), true)
  AND NOT list_contains(list_transform(item_ratings, lambda x: x IS NULL), true)) THEN 'bad_arrays'
         WHEN n IS NOT NULL AND n < 1 THEN 'bad_n' END AS reason
  FROM visitor_requests) WHERE reason IS NOT NULL))) a JOIN (SELECT p.request_id, i.movie_id AS item_id, CAST(p.profile[1] AS DOUBLE) * CAST(i.features[1] AS DOUBLE) + CAST(p.profile[2] AS DOUBLE) * CAST(i.features[2] AS DOUBLE) + CAST(p.profile[3] AS DOUBLE) * CAST(i.features[3] AS DOUBLE) + CAST(p.profile[4] AS DOUBLE) * CAST(i.features[4] AS DOUBLE) + CAST(p.profile[5] AS DOUBLE) * CAST(i.features[5] AS DOUBLE) + CAST(p.profile[6] AS DOUBLE) * CAST(i.features[6] AS DOUBLE) + CAST(p.profile[7] AS DOUBLE) * CAST(i.features[7] AS DOUBLE) + CAST(p.profile[8] AS DOUBLE) * CAST(i.features[8] AS DOUBLE) + CAST(p.profile[9] AS DOUBLE) * CAST(i.features[9] AS DOUBLE) + CAST(p.profile[10] AS DOUBLE) * CAST(i.features[10] AS DOUBLE) AS score
FROM (SELECT request_id, [sum(rating * CAST(features[1] AS DOUBLE)), sum(rating * CAST(features[2] AS DOUBLE)), sum(rating * CAST(features[3] AS DOUBLE)), sum(rating * CAST(features[4] AS DOUBLE)), sum(rating * CAST(features[5] AS DOUBLE)), sum(rating * CAST(features[6] AS DOUBLE)), sum(rating * CAST(features[7] AS DOUBLE)), sum(rating * CAST(features[8] AS DOUBLE)), sum(rating * CAST(features[9] AS DOUBLE)), sum(rating * CAST(features[10] AS DOUBLE))] AS profile FROM (SELECT a.request_id, a.item_id, a.rating, i.features FROM (SELECT p.request_id, p.item_id, arg_max(p.rating, p.pos) AS rating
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
  AND NOT list_contains(list_transform(item_ratings, lambda x: x IS NULL), true))) p GROUP BY p.request_id, p.item_id) a JOIN item_vectors i ON a.item_id = i.movie_id) GROUP BY request_id) p CROSS JOIN item_vectors i) s ON a.request_id = s.request_id)) WHERE rank <= n
