-- Lines refused by the sales ingest, with file, line number and reason.
WITH l AS (
    SELECT seq, file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM sales_feed
),
k AS (
    SELECT * FROM l
    WHERE line <> '' AND line <> 'Transaction_ID,Date,Customer_ID,Gender,Age,Product_Category,Quantity,Price_per_Unit,Total_Amount'
),
f AS (
    SELECT seq, len(string_split(line, ',')) AS nf,
           list_transform(string_split(line, ','), lambda x: nullif(trim(x, ' '), '')) AS v
    FROM k
),
t AS (
    SELECT seq, nf, v,
           CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS INTEGER) END AS transaction_id,
           v[2] AS date, v[3] AS customer_id, v[4] AS gender,
           CASE WHEN regexp_full_match(v[5], '[+-]?[0-9]+') THEN TRY_CAST(v[5] AS INTEGER) END AS age,
           v[6] AS product_category,
           CASE WHEN regexp_full_match(v[7], '[+-]?[0-9]+') THEN TRY_CAST(v[7] AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(v[8], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v[8] AS DOUBLE) END AS price_per_unit,
           CASE WHEN regexp_full_match(v[9], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v[9] AS DOUBLE) END AS total_amount
    FROM f
),
r AS (
    SELECT k.file_name, k.line_no, s.line, 
        CASE
            WHEN t.nf <> 9 THEN 'expected 9 fields, got ' || t.nf
            WHEN t.v[1] IS NOT NULL AND t.transaction_id IS NULL THEN 'bad transaction_id'
            WHEN t.v[5] IS NOT NULL AND t.age IS NULL THEN 'bad age'
            WHEN t.v[7] IS NOT NULL AND t.quantity IS NULL THEN 'bad quantity'
            WHEN t.v[8] IS NOT NULL AND t.price_per_unit IS NULL THEN 'bad price_per_unit'
            WHEN t.v[9] IS NOT NULL AND t.total_amount IS NULL THEN 'bad total_amount'
            WHEN t.transaction_id IS NULL THEN 'missing transaction_id'
        END AS reason
    FROM t JOIN k USING (seq) JOIN sales_feed s USING (seq)
)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
