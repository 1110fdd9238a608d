-- uses: offered_titles
SELECT
    coalesce(s.tconst, o.tconst) AS tconst,
    CASE WHEN s.tconst IS NULL THEN 'added' WHEN o.tconst IS NULL THEN 'missing' ELSE 'changed' END
        AS change_type,
    [
        name FOR name IN [
            CASE WHEN s.title_type IS DISTINCT FROM o.title_type THEN 'title_type' END,
            CASE WHEN s.primary_title IS DISTINCT FROM o.primary_title THEN 'primary_title' END,
            CASE WHEN s.original_title IS DISTINCT FROM o.original_title THEN 'original_title' END,
            CASE WHEN s.is_adult IS DISTINCT FROM o.is_adult THEN 'is_adult' END,
            CASE WHEN s.start_year IS DISTINCT FROM o.start_year THEN 'start_year' END,
            CASE WHEN s.end_year IS DISTINCT FROM o.end_year THEN 'end_year' END,
            CASE WHEN s.runtime_minutes IS DISTINCT FROM o.runtime_minutes
                THEN 'runtime_minutes' END,
            CASE WHEN s.genres IS DISTINCT FROM o.genres THEN 'genres' END
        ]
        IF name IS NOT NULL AND s.tconst = o.tconst
    ] AS changed_columns
FROM title_basics s FULL JOIN offered_titles o ON s.tconst = o.tconst
WHERE s IS DISTINCT FROM o
