-- uses: role_credits, known_for
SELECT link_name, missing_id, count(*) AS source_rows
FROM (
    SELECT 'rating_title' AS link_name, tconst AS missing_id
    FROM title_ratings ANTI JOIN title_basics USING (tconst)
    UNION ALL
    SELECT 'crew_title', tconst FROM title_crew ANTI JOIN title_basics USING (tconst)
    UNION ALL
    SELECT 'known_for', tconst FROM known_for ANTI JOIN title_basics USING (tconst)
    UNION ALL
    SELECT crew_role, nconst FROM role_credits ANTI JOIN name_basics USING (nconst)
)
GROUP BY ALL
