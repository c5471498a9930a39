-- The 100 most frequent tokens.
WITH t AS (SELECT unnest(CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word FROM text_lines),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 100
