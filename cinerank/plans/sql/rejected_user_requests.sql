-- Known-user requests rejected for an n below 1.
-- DuckDB SQL over the input tables registered as views under their names.
SELECT request_id, user_id, 'bad_n' AS reason FROM user_requests WHERE COALESCE(n, 6) < 1
