-- uses: good_lines
SELECT f[1] AS tconst, f[2]::DECIMAL(3, 1) AS average_rating, f[3]::INTEGER AS num_votes
FROM good_lines
WHERE file_name = 'title_ratings'
