SELECT record_id, feed_name, file_name, name,
       if(cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, cell) AS as_text,
       if(regexp_full_match(cell, '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
          try_cast(cell AS TIMESTAMP), NULL) AS as_time,
       if(regexp_full_match(cell, '-?\d+(\.\d+)?'), try_cast(cell AS DECIMAL(38, 18)), NULL) AS as_number
FROM (SELECT *,
             unnest(string_split(csv_header, ',')) AS name,
             unnest([if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                     FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]) AS cell
      FROM csv_records)
