-- uses: checked_export_lines
SELECT feed, file_name, line_text, reason FROM checked_export_lines WHERE reason IS NOT NULL
