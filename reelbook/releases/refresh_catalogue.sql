-- uses: checked_lines, offered_titles, offered_ratings, offered_crew, offered_people
WITH paired AS (
    SELECT 'title_basics' AS table_name, s.tconst AS stored_id, o.tconst AS offered_id,
        s IS NOT DISTINCT FROM o AS same
    FROM title_basics s FULL JOIN offered_titles o ON s.tconst = o.tconst
    UNION ALL
    SELECT 'title_ratings', s.tconst, o.tconst, s IS NOT DISTINCT FROM o
    FROM title_ratings s FULL JOIN offered_ratings o ON s.tconst = o.tconst
    UNION ALL
    SELECT 'title_crew', s.tconst, o.tconst, s IS NOT DISTINCT FROM o
    FROM title_crew s FULL JOIN offered_crew o ON s.tconst = o.tconst
    UNION ALL
    SELECT 'name_basics', s.nconst, o.nconst, s IS NOT DISTINCT FROM o
    FROM name_basics s FULL JOIN offered_people o ON s.nconst = o.nconst
),
mentioned AS (SELECT DISTINCT file_name, f[1] AS mentioned_id FROM checked_lines)
SELECT
    table_name,
    count(offered_id) FILTER (stored_id IS NULL) AS inserted,
    count(offered_id) FILTER (stored_id IS NOT NULL AND NOT same) AS updated,
    count(offered_id) FILTER (same) AS unchanged,
    count(mentioned_id) FILTER (offered_id IS NULL) AS held,
    count(stored_id) FILTER (mentioned_id IS NULL) AS deleted,
    inserted + updated + unchanged + held AS rows_after
FROM (VALUES ('title_basics'), ('title_ratings'), ('title_crew'), ('name_basics')) AS t (table_name)
LEFT JOIN paired USING (table_name)
LEFT JOIN mentioned ON file_name = table_name AND mentioned_id = stored_id
GROUP BY table_name
