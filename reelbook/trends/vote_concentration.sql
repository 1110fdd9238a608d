-- uses: title_genres
WITH ranked AS (
    SELECT
        decade, genre, num_votes,
        row_number() OVER most_voted_first AS position,
        sum(num_votes) OVER most_voted_first - num_votes AS votes_before,
        count(*) OVER whole AS title_count,
        sum(num_votes) OVER whole::BIGINT AS total_votes
    FROM title_genres JOIN title_ratings USING (tconst)
    WHERE start_year BETWEEN 1900 AND 2029 AND num_votes > 0
    WINDOW
        whole AS (PARTITION BY decade, genre),
        most_voted_first AS (PARTITION BY decade, genre ORDER BY num_votes DESC, tconst)
)
SELECT
    decade, genre, title_count, total_votes,
    count(*) FILTER (2 * votes_before < total_votes) AS titles_for_half,
    sum(num_votes * (title_count + 1 - 2 * position)) / title_count / total_votes AS gini
FROM ranked
WHERE title_count >= 5
GROUP BY decade, genre, title_count, total_votes
