-- uses: offered_titles as title_basics, offered_ratings as title_ratings
-- uses: offered_crew as title_crew, offered_people as name_basics
-- uses: headline_rankings
SELECT * FROM headline_rankings
