-- The well-formed lines of all four files.
-- uses: checked_lines
SELECT file_name, line_no, raw_line, f FROM checked_lines WHERE reason IS NULL
