-- uses: checked_lines
SELECT
    file_name, count(line_no) AS data_lines, count(reason) AS bad_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no, count(reason) = 0 AS passed
FROM (VALUES ('title_basics'), ('title_ratings'), ('title_crew'), ('name_basics')) AS t (file_name)
LEFT JOIN checked_lines USING (file_name)
GROUP BY file_name
