-- uses: title_genres
SELECT
    published_at::DATE AS activity_date, genre, count(*) AS updates,
    count(DISTINCT tconst) AS titles,
    count(*) FILTER (average_rating IS NULL OR num_votes IS NULL) AS withdrawals
FROM (SELECT DISTINCT * FROM rating_updates) JOIN title_genres USING (tconst)
WHERE received_at <= published_at + INTERVAL 24 HOUR
GROUP BY ALL
