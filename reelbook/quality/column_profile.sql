WITH cells AS (
    SELECT 'title_basics' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM title_basics)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'title_ratings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM title_ratings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'title_crew', * FROM (SELECT COLUMNS(*)::VARCHAR FROM title_crew)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'name_basics', * FROM (SELECT COLUMNS(*)::VARCHAR FROM name_basics)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
listed AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('title_basics', 'title_ratings', 'title_crew', 'name_basics')
)
SELECT
    listed.table_name, listed.column_name, count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    min(CASE WHEN NOT is_text THEN cell::DOUBLE END) AS min_number,
    max(CASE WHEN NOT is_text THEN cell::DOUBLE END) AS max_number,
    max(CASE WHEN is_text THEN length(cell) END)::INTEGER AS max_length
FROM listed
LEFT JOIN cells ON cells.table_name = listed.table_name AND cells.column_name = listed.column_name
GROUP BY ALL
