-- Occurrences of every distinct token.
WITH t AS (SELECT unnest(CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') END) AS word FROM text_lines)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY word
