-- uses: good_lines
SELECT
    f[1] AS tconst,
    [item FOR item IN string_split(f[2], ',') IF item <> ''] AS directors,
    [item FOR item IN string_split(f[3], ',') IF item <> ''] AS writers
FROM good_lines
WHERE file_name = 'title_crew'
