-- uses: checked_lines
SELECT
    file_name, f[1] AS row_id, count(*) AS line_count, count(DISTINCT raw_line) AS versions,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM checked_lines
WHERE f[1] IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
