WITH records AS (
    SELECT record_no, list(if(missing, NULL, raw_text) ORDER BY place) AS kept,
           (count(raw_text) FILTER (missing))::INT AS nulled_fields
    FROM (SELECT DISTINCT * FROM ({{delivered_cells}}) WHERE table_name = 'customers')
    GROUP BY record_no
)
SELECT record_no, kept[1] AS customer_id, kept[2] AS registered_at, kept[3] AS city,
       kept[4] AS acquisition_channel, nulled_fields
FROM records JOIN raw_customers USING (record_no)
