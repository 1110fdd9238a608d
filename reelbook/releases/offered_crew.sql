-- uses: offered_lines
SELECT f[1] AS tconst, f[2] AS directors, f[3] AS writers
FROM offered_lines
WHERE file_name = 'title_crew'
