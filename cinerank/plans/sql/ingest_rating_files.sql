-- Strictly parsed lines of uploaded files that hold no malformed line.
-- DuckDB SQL over the input tables registered as views under their names.
WITH parsed AS (SELECT file_name, line_no,
       CASE WHEN regexp_full_match(regexp_replace(f[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS INTEGER) END AS user_id,
       CASE WHEN regexp_full_match(regexp_replace(f[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(f[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS INTEGER) END AS item_id,
       CASE WHEN regexp_full_match(regexp_replace(f[3], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND COALESCE(isfinite(TRY_CAST(regexp_replace(f[3], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE)), false) THEN TRY_CAST(regexp_replace(f[3], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) END AS rating
FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM rating_lines)),
bad AS (SELECT DISTINCT file_name FROM parsed WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL)
SELECT file_name, line_no, user_id, item_id, rating FROM parsed
WHERE file_name NOT IN (SELECT file_name FROM bad)
