-- The control figures of the six stored tables.
SELECT table_name, load_order, count(row_key) AS row_count,
       coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_fields,
       max(instant) AS latest_at, sum(money) AS money_total
FROM (VALUES ('customers', 1), ('products', 2), ('orders', 3), ('order_items', 4), ('payments', 5), ('returns', 6))
    AS listed(table_name, load_order)
LEFT JOIN ({{stored_rows}}) USING (table_name)
GROUP BY ALL
