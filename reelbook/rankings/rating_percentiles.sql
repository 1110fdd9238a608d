SELECT
    tconst, title_type, start_year // 10 * 10 AS decade,
    count(*) OVER cohort AS peers,
    cume_dist() OVER (cohort ORDER BY average_rating) AS rating_percentile,
    cume_dist() OVER (cohort ORDER BY num_votes) AS votes_percentile
FROM title_basics JOIN title_ratings USING (tconst)
WHERE start_year BETWEEN 1900 AND 2029
WINDOW cohort AS (PARTITION BY title_type, start_year // 10)
