-- Every non-empty uploaded line with NULL for unparseable fields.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT file_name, line_no, CASE WHEN regexp_full_match(regexp_replace(f[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS INTEGER) END AS user_id, CASE WHEN regexp_full_match(regexp_replace(f[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS INTEGER) END AS item_id, CASE WHEN regexp_full_match(regexp_replace(f[3], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace(f[3], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace(f[3], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS rating
FROM (SELECT file_name, line_no, string_split(t, ',') AS f
      FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM rating_lines) WHERE t <> '')
