-- The offered rows, and the stored ones whose id the release mentions without offering a row.
-- uses: checked_lines, offered_titles
SELECT * FROM offered_titles
UNION ALL
SELECT * FROM main.title_basics ANTI JOIN offered_titles USING (tconst)
WHERE tconst IN (SELECT f[1] FROM checked_lines WHERE file_name = 'title_basics')
