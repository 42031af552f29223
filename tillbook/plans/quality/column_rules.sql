-- The 31 columns of the store, and what each of them may hold. Bounds are inclusive.
SELECT * FROM (VALUES
    ('customers', 1, 'customer_id', 'string', true, NULL, NULL, NULL, NULL),
    ('customers', 2, 'registered_at', 'timestamp', true, NULL, NULL, NULL, NULL),
    ('customers', 3, 'city', 'string', true, NULL, NULL, NULL, NULL),
    ('customers', 4, 'acquisition_channel', 'string', true, NULL, NULL, NULL,
        ['organic', 'paid_search', 'social', 'email', 'referral']),
    ('products', 1, 'product_id', 'string', true, NULL, NULL, NULL, NULL),
    ('products', 2, 'product_name', 'string', true, NULL, NULL, NULL, NULL),
    ('products', 3, 'category', 'string', true, NULL, NULL, NULL, NULL),
    ('products', 4, 'unit_price', 'decimal(10,2)', true, 0.01, NULL, NULL, NULL),
    ('products', 5, 'unit_cost', 'decimal(10,2)', true, 0, NULL, NULL, NULL),
    ('orders', 1, 'order_id', 'string', true, NULL, NULL, NULL, NULL),
    ('orders', 2, 'customer_id', 'string', true, NULL, NULL, 'customers', NULL),
    ('orders', 3, 'ordered_at', 'timestamp', true, NULL, NULL, NULL, NULL),
    ('orders', 4, 'status', 'string', true, NULL, NULL, NULL, ['completed', 'cancelled']),
    ('orders', 5, 'delivery_days', 'int', false, 0, 60, NULL, NULL),
    ('orders', 6, 'promo_code', 'string', false, NULL, NULL, NULL, NULL),
    ('order_items', 1, 'order_item_id', 'string', true, NULL, NULL, NULL, NULL),
    ('order_items', 2, 'order_id', 'string', true, NULL, NULL, 'orders', NULL),
    ('order_items', 3, 'product_id', 'string', true, NULL, NULL, 'products', NULL),
    ('order_items', 4, 'quantity', 'int', true, 1, NULL, NULL, NULL),
    ('order_items', 5, 'unit_price', 'decimal(10,2)', true, 0.01, NULL, NULL, NULL),
    ('order_items', 6, 'discount_pct', 'decimal(5,4)', true, 0, 1, NULL, NULL),
    ('payments', 1, 'payment_id', 'string', true, NULL, NULL, NULL, NULL),
    ('payments', 2, 'order_id', 'string', true, NULL, NULL, 'orders', NULL),
    ('payments', 3, 'paid_at', 'timestamp', true, NULL, NULL, NULL, NULL),
    ('payments', 4, 'payment_method', 'string', true, NULL, NULL, NULL, ['card', 'sbp', 'wallet', 'cash']),
    ('payments', 5, 'amount', 'decimal(12,2)', true, 0, NULL, NULL, NULL),
    ('returns', 1, 'return_id', 'string', true, NULL, NULL, NULL, NULL),
    ('returns', 2, 'order_item_id', 'string', true, NULL, NULL, 'order_items', NULL),
    ('returns', 3, 'returned_at', 'timestamp', true, NULL, NULL, NULL, NULL),
    ('returns', 4, 'reason', 'string', true, NULL, NULL, NULL, ['damaged', 'wrong_item', 'quality', 'changed_mind']),
    ('returns', 5, 'refunded_amount', 'decimal(12,2)', true, 0, NULL, NULL, NULL)
) AS rules(table_name, place, column_name, data_type, required, lowest, highest, parent, allowed)
