-- Running count of each token in (seq, position) order.
WITH t AS (SELECT seq, CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END AS toks FROM text_lines),
o AS (SELECT seq, CAST(i - 1 AS INTEGER) AS position, toks[i] AS word FROM t, range(1, len(toks) + 1) AS r(i))
SELECT seq, position, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY seq, position ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_count
FROM o
