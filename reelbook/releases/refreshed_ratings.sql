-- The offered rows, and the stored ones whose id the release mentions without offering a row.
-- uses: checked_lines, offered_ratings
SELECT * FROM offered_ratings
UNION ALL
SELECT * FROM main.title_ratings ANTI JOIN offered_ratings USING (tconst)
WHERE tconst IN (SELECT f[1] FROM checked_lines WHERE file_name = 'title_ratings')
