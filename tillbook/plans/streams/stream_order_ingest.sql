SELECT record_no, row_key AS order_id, cells['ordered_at']::TIMESTAMP AS ordered_at,
       if(faults IS NULL, 'accepted', 'quarantined') AS destination, faults AS broken_rules
FROM ({{delivered_records}})
WHERE table_name = 'orders'
