-- Number of lines.
SELECT CAST(count(*) AS BIGINT) AS records FROM text_lines
