SELECT seller_id,
       trim(seller_zip_code_prefix, ' ') AS seller_zip_code_prefix,
       array_to_string([upper(run[1]) || lower(run[2:])
                        FOR run IN regexp_extract_all(trim(seller_city, ' '), '[\pL\pN]+|[^\pL\pN]+|^$')],
                       '') AS seller_city,
       upper(trim(seller_state, ' ')) AS seller_state
FROM raw_sellers
WHERE seller_id IS NOT NULL
