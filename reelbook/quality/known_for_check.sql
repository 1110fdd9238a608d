-- uses: credits, known_for
WITH listed AS (SELECT nconst, list(tconst) AS titles FROM known_for GROUP BY nconst)
SELECT
    nconst,
    coalesce(len(titles), 0) AS listed_titles,
    count(*) FILTER (list_contains(titles, tconst)) AS confirmed_titles,
    first(tconst ORDER BY num_votes DESC, tconst) FILTER (num_votes IS NOT NULL) AS top_title,
    list_contains(coalesce(titles, []), top_title) AS top_is_listed
FROM name_basics
JOIN credits USING (nconst)
LEFT JOIN title_ratings USING (tconst)
LEFT JOIN listed USING (nconst)
GROUP BY nconst, titles
