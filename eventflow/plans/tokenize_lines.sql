-- Tokens of every line with their 0-based positions.
WITH t AS (SELECT seq, CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS toks FROM text_lines)
SELECT seq, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
FROM t, range(1, len(toks) + 1) AS r(i)
