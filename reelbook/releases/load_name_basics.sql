-- uses: good_lines
SELECT
    f[1] AS nconst, f[2] AS primary_name, f[3]::INTEGER AS birth_year, f[4]::INTEGER AS death_year,
    [item FOR item IN string_split(f[5], ',') IF item <> ''] AS primary_profession,
    [item FOR item IN string_split(f[6], ',') IF item <> ''] AS known_for_titles
FROM good_lines
WHERE file_name = 'name_basics'
