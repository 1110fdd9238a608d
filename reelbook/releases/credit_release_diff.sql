-- uses: role_credits, offered_credits, offered_crew
SELECT *
FROM (
    SELECT tconst, crew_role, nconst, 'added' AS change_type
    FROM offered_credits ANTI JOIN role_credits USING (tconst, crew_role, nconst)
    UNION ALL
    SELECT tconst, crew_role, nconst, 'removed'
    FROM role_credits ANTI JOIN offered_credits USING (tconst, crew_role, nconst)
)
WHERE tconst IN (SELECT tconst FROM title_crew INTERSECT SELECT tconst FROM offered_crew)
