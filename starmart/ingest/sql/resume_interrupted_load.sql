SELECT extract_date, rows_in_file, rows_extracted, rows_rejected,
       if(rows_rejected = 0, 'success', 'failed') AS status,
       if(rows_rejected = 0, rows_extracted, 0) AS landed_rows,
       watermark_after
FROM order_file_loads
