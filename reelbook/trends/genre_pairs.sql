-- uses: title_genres
WITH sized AS (SELECT tconst, genre, count(*) OVER (PARTITION BY genre) AS own FROM title_genres)
SELECT
    a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles,
    count(*) * (SELECT count(DISTINCT tconst) FROM sized) / (a.own * b.own) AS lift,
    sum((average_rating * 10)::BIGINT * num_votes) / nullif(10 * sum(num_votes), 0) AS weighted_avg
FROM sized a JOIN sized b USING (tconst) LEFT JOIN title_ratings USING (tconst)
WHERE a.genre < b.genre
GROUP BY a.genre, b.genre, a.own, b.own
HAVING count(*) >= 5
