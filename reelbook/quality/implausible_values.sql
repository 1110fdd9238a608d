-- uses: credits
SELECT 'adult_flag' AS rule_name, tconst AS row_id FROM title_basics WHERE is_adult NOT IN (0, 1)
UNION
SELECT 'ends_before_start', tconst FROM title_basics WHERE end_year < start_year
UNION
SELECT 'no_runtime', tconst FROM title_basics WHERE runtime_minutes <= 0
UNION
SELECT 'rating_range', tconst FROM title_ratings WHERE average_rating < 1 OR average_rating > 10
UNION
SELECT 'no_votes', tconst FROM title_ratings WHERE num_votes <= 0
UNION
SELECT 'dies_before_birth', nconst FROM name_basics WHERE death_year < birth_year
UNION
SELECT 'credited_before_birth', nconst
FROM credits JOIN name_basics USING (nconst)
WHERE start_year < birth_year
