-- The offered rows, and the stored ones whose id the release mentions without offering a row.
-- uses: checked_lines, offered_people
SELECT * FROM offered_people
UNION ALL
SELECT * FROM main.name_basics ANTI JOIN offered_people USING (nconst)
WHERE nconst IN (SELECT f[1] FROM checked_lines WHERE file_name = 'name_basics')
