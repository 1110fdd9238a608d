-- The data lines of all four files, with their fields and the reason why they are bad.
WITH lines AS (
    SELECT 'title_basics' AS file_name, * FROM title_basics_lines WHERE raw_line NOT LIKE 'tconst%'
    UNION ALL
    SELECT 'title_ratings', * FROM title_ratings_lines WHERE raw_line NOT LIKE 'tconst%'
    UNION ALL
    SELECT 'title_crew', * FROM title_crew_lines WHERE raw_line NOT LIKE 'tconst%'
    UNION ALL
    SELECT 'name_basics', * FROM name_basics_lines WHERE raw_line NOT LIKE 'nconst%'
),
layouts (file_name, width, required, ints, ratings) AS (
    VALUES
        ('title_basics', 9, [1, 5], [5, 6, 7, 8], []),
        ('title_ratings', 3, [1, 2, 3], [3], [2]),
        ('title_crew', 3, [1], [], []),
        ('name_basics', 6, [1], [3, 4], [])
),
split AS (
    SELECT *, [nullif(nullif(field, ''), '\N') FOR field IN string_split(raw_line, chr(9))] AS f
    FROM lines
)
SELECT
    split.*,
    CASE
        WHEN len(f) <> width THEN 'field_count'
        WHEN list_bool_or([f[i] IS NULL FOR i IN required]) THEN 'missing_value'
        WHEN list_bool_or([NOT regexp_full_match(f[i], '[+-]?[0-9]+') FOR i IN ints])
            OR list_bool_or([f[i] IS NOT NULL AND TRY_CAST(f[i] AS INTEGER) IS NULL FOR i IN ints])
            OR list_bool_or([NOT regexp_full_match(f[i], '[0-9][0-9]?(\.[0-9])?') FOR i IN ratings])
            THEN 'bad_number'
    END AS reason
FROM split JOIN layouts USING (file_name)
