SELECT file_path, count(status) AS data_lines,
       count(*) FILTER (status = 'empty') AS empty_lines,
       count(*) FILTER (status = 'wrong_field_count') AS wrong_field_count,
       count(*) FILTER (status = 'bad_number') AS bad_numbers,
       count(*) FILTER (status = 'good') AS good_lines,
       max(absent)::INT AS missing_columns
FROM ({checked_packet_lines})
GROUP BY file_path
