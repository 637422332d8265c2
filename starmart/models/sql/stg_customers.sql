SELECT customer_id,
       customer_unique_id,
       trim(customer_zip_code_prefix, ' ') AS customer_zip_code_prefix,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(trim(customer_city, ' '), '[\pL\pN]+|[^\pL\pN]+|^$')],
                       '') AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state
FROM raw_customers
WHERE customer_id IS NOT NULL
