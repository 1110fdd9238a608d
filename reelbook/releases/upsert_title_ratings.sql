-- uses: offered_ratings
SELECT
    coalesce(o.tconst, s.tconst) AS tconst,
    coalesce(o.average_rating, s.average_rating) AS average_rating,
    coalesce(o.num_votes, s.num_votes) AS num_votes,
    CASE
        WHEN s.tconst IS NULL THEN 'inserted'
        WHEN o.tconst IS NULL THEN 'kept'
        WHEN o.average_rating = s.average_rating AND o.num_votes = s.num_votes THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM title_ratings s FULL JOIN offered_ratings o ON s.tconst = o.tconst
