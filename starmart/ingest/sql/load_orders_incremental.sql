SELECT e.*
FROM order_extracts e
JOIN order_file_loads USING (extract_date)
WHERE rows_rejected = 0 AND order_purchase_timestamp > watermark
