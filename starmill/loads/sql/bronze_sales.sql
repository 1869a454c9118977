-- uses: sales_file_lines
SELECT * EXCLUDE (file_name) FROM sales_file_lines
