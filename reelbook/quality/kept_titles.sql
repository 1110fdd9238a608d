-- Every title with the id under which it stays once double entries are folded.
-- uses: duplicate_titles
SELECT tconst, coalesce(kept_tconst, tconst) AS kept
FROM title_basics LEFT JOIN duplicate_titles USING (tconst)
