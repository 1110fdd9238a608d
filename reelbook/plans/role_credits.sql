-- Every title once per role and person, with the position of the first mention.
SELECT tconst, crew_role, nconst, min(mention) AS mention
FROM (
    SELECT tconst, crew_role, unnest(people) AS nconst, generate_subscripts(people, 1) AS mention
    FROM (
        SELECT tconst, 'director' AS crew_role, string_split(directors, ',') AS people
        FROM title_crew
        UNION ALL
        SELECT tconst, 'writer', string_split(writers, ',') FROM title_crew
    )
)
WHERE nconst <> ''
GROUP BY ALL
