WITH compared(table_name, column_name, place, is_label) AS (VALUES
    ('customers', 'acquisition_channel', 4, true),
    ('products', 'category', 3, true), ('products', 'unit_price', 4, false), ('products', 'unit_cost', 5, false),
    ('orders', 'status', 4, true), ('orders', 'delivery_days', 5, false),
    ('order_items', 'quantity', 4, false), ('order_items', 'unit_price', 5, false),
    ('order_items', 'discount_pct', 6, false),
    ('payments', 'payment_method', 4, true), ('payments', 'amount', 5, false),
    ('returns', 'reason', 4, true), ('returns', 'refunded_amount', 5, false)
),
both_sides AS (
    SELECT table_name, fields, true AS stored FROM ({{stored_rows}})
    UNION ALL SELECT table_name, map_values(cells), false FROM ({{current_records}})
),
tallies AS (
    SELECT table_name, column_name, is_label, fields[place] AS value,
           count(*) FILTER (stored) AS in_store, count(*) FILTER (NOT stored) AS in_delivery
    FROM compared LEFT JOIN both_sides USING (table_name) GROUP BY ALL
),
sizes AS (
    SELECT table_name, column_name,
           sum(if(value IS NULL, 0, in_store))::BIGINT AS stored_values,
           sum(if(value IS NULL, 0, in_delivery))::BIGINT AS delivered_values,
           sum(if(value IS NULL, in_store, 0))::BIGINT AS stored_nulls,
           sum(if(value IS NULL, in_delivery, 0))::BIGINT AS delivered_nulls
    FROM tallies GROUP BY ALL
),
gaps AS (
    SELECT *, in_store / nullif(stored_values, 0) - in_delivery / nullif(delivered_values, 0) AS gap
    FROM tallies JOIN sizes USING (table_name, column_name) WHERE value IS NOT NULL
),
distances AS (
    SELECT table_name, column_name, if(bool_or(is_label), sum(abs(gap)) / 2, max(abs(gap_so_far))) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY table_name, column_name
                                   ORDER BY try_cast(value AS DECIMAL(18, 4))) AS gap_so_far FROM gaps)
    GROUP BY ALL
)
SELECT sizes.*, distance FROM sizes LEFT JOIN distances USING (table_name, column_name)
