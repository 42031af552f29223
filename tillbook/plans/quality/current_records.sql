-- Each key's last record without a fault.
SELECT * FROM ({{delivered_records}})
WHERE faults IS NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY table_name, row_key)
