-- The headline rankings once the release is merged into the stored tables.
-- uses: refreshed_titles as title_basics, refreshed_ratings as title_ratings
-- uses: refreshed_crew as title_crew, refreshed_people as name_basics
-- uses: headline_rankings
SELECT * FROM headline_rankings
