-- Every person once per title that they are said to be known for.
SELECT DISTINCT *
FROM (SELECT nconst, unnest(string_split(known_for_titles, ',')) AS tconst FROM name_basics)
WHERE tconst <> ''
