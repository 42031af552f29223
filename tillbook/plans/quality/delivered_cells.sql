-- One row per field of every delivered row: its cleaned value as canonical text, and its fault.
WITH cells AS (
    SELECT 'customers' AS table_name, record_no, [*COLUMNS(* EXCLUDE record_no)] AS fields FROM raw_customers
    UNION ALL SELECT 'products', record_no, [*COLUMNS(* EXCLUDE record_no)] FROM raw_products
    UNION ALL SELECT 'orders', record_no, [*COLUMNS(* EXCLUDE record_no)] FROM raw_orders
    UNION ALL SELECT 'order_items', record_no, [*COLUMNS(* EXCLUDE record_no)] FROM raw_order_items
    UNION ALL SELECT 'payments', record_no, [*COLUMNS(* EXCLUDE record_no)] FROM raw_payments
    UNION ALL SELECT 'returns', record_no, [*COLUMNS(* EXCLUDE record_no)] FROM raw_returns
),
classed AS (
    SELECT *,
           coalesce(raw_text, '') IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
               '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS missing,
           regexp_full_match(raw_text, '[+-]?\d+(\.\d+)?') AS is_number,
           regexp_full_match(raw_text, '\d{4}-\d\d-\d\d([T ]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?')
               AND raw_text[1:4] > '0000' AND raw_text[12:13] < '24'
               AND regexp_extract(raw_text, '[+-](\d\d:\d\d)', 1) <= '18:00' AS is_time
    FROM (SELECT table_name, record_no, unnest(fields) AS raw_text, generate_subscripts(fields, 1) AS place FROM cells)
    JOIN ({{column_rules}}) USING (table_name, place)
),
typed AS (
    SELECT *,
           CASE WHEN NOT is_time THEN NULL
                WHEN regexp_matches(raw_text[20:], '[Z+-]') THEN timezone('UTC', try_cast(raw_text AS TIMESTAMPTZ))
                ELSE try_cast(raw_text AS TIMESTAMP) END AS instant,
           CASE WHEN NOT is_number THEN NULL
                WHEN data_type = 'decimal(10,2)' THEN try_cast(raw_text AS DECIMAL(10, 2))
                WHEN data_type = 'decimal(12,2)' THEN try_cast(raw_text AS DECIMAL(12, 2))
                WHEN data_type = 'decimal(5,4)' THEN try_cast(raw_text AS DECIMAL(5, 4))
                WHEN trim(split_part(raw_text, '.', 2), '0') = '' THEN try_cast(split_part(raw_text, '.', 1) AS INT)
           END::DECIMAL(18, 4) AS number
    FROM classed
)
SELECT table_name, record_no, place, column_name, parent, raw_text, missing, is_number,
       CASE data_type WHEN 'string' THEN if(missing, NULL, raw_text)
                      WHEN 'timestamp' THEN instant::VARCHAR
                      ELSE number::VARCHAR END AS cleaned,
       CASE WHEN missing THEN if(required, 'not_null', NULL)
            WHEN column_name = 'delivery_days' AND NOT is_number THEN NULL
            WHEN cleaned IS NULL THEN 'type'
            WHEN NOT list_contains(allowed, raw_text) THEN 'allowed_values'
            WHEN number < lowest OR number > highest THEN 'range' END AS fault
FROM typed
