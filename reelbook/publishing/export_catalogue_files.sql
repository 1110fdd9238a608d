WITH fields AS (
    SELECT 'title_basics' AS file_name, [
        tconst, title_type, primary_title, original_title, is_adult::VARCHAR, start_year::VARCHAR,
        end_year::VARCHAR, runtime_minutes::VARCHAR, genres
    ] AS f
    FROM title_basics
    UNION ALL
    SELECT 'title_ratings', [tconst, average_rating::VARCHAR, num_votes::VARCHAR] FROM title_ratings
    UNION ALL
    SELECT 'title_crew', [tconst, directors, writers] FROM title_crew
    UNION ALL
    SELECT 'name_basics', [
        nconst, primary_name, birth_year::VARCHAR, death_year::VARCHAR, primary_profession,
        known_for_titles
    ]
    FROM name_basics
)
SELECT
    file_name,
    array_to_string(
        [coalesce(regexp_replace(field, '[\t\r\n]', ' ', 'g'), '\N') FOR field IN f], chr(9)
    ) AS raw_line
FROM fields
