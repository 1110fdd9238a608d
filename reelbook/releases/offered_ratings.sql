-- uses: offered_lines
SELECT
    f[1] AS tconst,
    TRY_CAST(f[2] AS DECIMAL(3, 1)) AS average_rating,
    TRY_CAST(f[3] AS INTEGER) AS num_votes
FROM offered_lines
WHERE file_name = 'title_ratings'
