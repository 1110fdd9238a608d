-- uses: checked_lines
WITH kept (table_name, column_name, field_no, pattern) AS (
    VALUES
        ('title_basics', 'tconst', 1, NULL),
        ('title_basics', 'title_type', 2, NULL),
        ('title_basics', 'genres', 9, NULL),
        ('title_basics', 'start_year', 6, '[+-]?[0-9]+'),
        ('title_ratings', 'tconst', 1, NULL),
        ('title_ratings', 'average_rating', 2, '[0-9][0-9]?(\.[0-9])?'),
        ('title_ratings', 'num_votes', 3, '[+-]?[0-9]+'),
        ('title_crew', 'tconst', 1, NULL),
        ('title_crew', 'directors', 2, NULL),
        ('title_crew', 'writers', 3, NULL),
        ('name_basics', 'nconst', 1, NULL),
        ('name_basics', 'primary_name', 2, NULL)
),
loaded AS (
    SELECT * FROM checked_lines
    WHERE raw_line <> '' AND (file_name <> 'name_basics' OR f[2] IS NOT NULL)
),
cells AS (
    SELECT
        table_name, column_name, line_no, f[field_no] AS field,
        CASE
            WHEN pattern IS NULL THEN field
            WHEN regexp_full_match(field, pattern) AND TRY_CAST(field AS INTEGER) IS NOT NULL
                THEN CAST(field AS DECIMAL(11, 1))::VARCHAR
        END AS typed
    FROM kept LEFT JOIN loaded ON file_name = table_name
)
SELECT
    table_name, column_name, count(line_no) AS row_count,
    count(line_no) - count(typed) AS null_count, count(DISTINCT typed) AS distinct_count
FROM cells
GROUP BY ALL
