SELECT title_type, list(num_votes ORDER BY num_votes) AS votes
FROM title_basics JOIN title_ratings USING (tconst)
GROUP BY title_type
