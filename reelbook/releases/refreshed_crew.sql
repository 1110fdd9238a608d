-- The offered rows, and the stored ones whose id the release mentions without offering a row.
-- uses: checked_lines, offered_crew
SELECT * FROM offered_crew
UNION ALL
SELECT * FROM main.title_crew ANTI JOIN offered_crew USING (tconst)
WHERE tconst IN (SELECT f[1] FROM checked_lines WHERE file_name = 'title_crew')
