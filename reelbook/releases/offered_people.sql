-- uses: offered_lines
SELECT
    f[1] AS nconst, f[2] AS primary_name, f[3]::INTEGER AS birth_year, f[4]::INTEGER AS death_year,
    f[5] AS primary_profession, f[6] AS known_for_titles
FROM offered_lines
WHERE file_name = 'name_basics'
