-- uses: role_credits
SELECT
    start_year // 10 * 10 AS decade, (start_year - birth_year) // 10 * 10 AS age_band,
    count(*) AS credits, count(DISTINCT nconst) AS directors, avg(average_rating) AS avg_rating
FROM role_credits
JOIN title_basics USING (tconst)
JOIN name_basics USING (nconst)
LEFT JOIN title_ratings USING (tconst)
WHERE crew_role = 'director'
    AND start_year BETWEEN 1900 AND 2029
    AND start_year::BIGINT - birth_year BETWEEN 0 AND 119
GROUP BY ALL
