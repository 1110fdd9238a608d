-- uses: offered_crew as title_crew, role_credits
SELECT tconst, crew_role, nconst FROM role_credits
