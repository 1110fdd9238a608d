-- uses: role_credits
SELECT
    tconst, nconst, bool_or(crew_role = 'director') AS is_director,
    bool_or(crew_role = 'writer') AS is_writer, primary_name
FROM role_credits LEFT JOIN name_basics USING (nconst)
GROUP BY ALL
