-- uses: checked_lines
SELECT file_name, line_no, reason, raw_line FROM checked_lines WHERE reason IS NOT NULL
