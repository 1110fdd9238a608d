-- uses: good_lines
SELECT
    f[1] AS tconst, f[2] AS title_type, f[3] AS primary_title, f[4] AS original_title,
    f[5]::INTEGER AS is_adult, f[6]::INTEGER AS start_year, f[7]::INTEGER AS end_year,
    f[8]::INTEGER AS runtime_minutes,
    [item FOR item IN string_split(f[9], ',') IF item <> ''] AS genres
FROM good_lines
WHERE file_name = 'title_basics'
