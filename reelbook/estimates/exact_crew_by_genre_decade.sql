-- uses: title_genres, role_credits
SELECT decade, genre, count(DISTINCT tconst) AS titles, count(DISTINCT nconst) AS people
FROM title_genres JOIN role_credits USING (tconst)
WHERE start_year BETWEEN 1900 AND 2029
GROUP BY ALL
