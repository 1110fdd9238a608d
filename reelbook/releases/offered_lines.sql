-- The fields of each id whose good lines are all identical.
-- uses: good_lines
SELECT file_name, any_value(f) AS f
FROM good_lines
GROUP BY file_name, good_lines.f[1]
HAVING count(DISTINCT raw_line) = 1
