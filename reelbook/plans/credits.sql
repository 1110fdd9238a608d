-- Every title once per credited person, with its year if it has one.
-- uses: role_credits
SELECT DISTINCT tconst, nconst, start_year
FROM role_credits LEFT JOIN title_basics USING (tconst)
