-- uses: credits
SELECT
    nconst, primary_name, start_year, list(tconst ORDER BY tconst) AS title_ids,
    sum(count(*)) OVER (PARTITION BY nconst ORDER BY start_year)::BIGINT AS titles_so_far
FROM credits JOIN name_basics USING (nconst)
WHERE start_year IS NOT NULL AND primary_name IS NOT NULL
GROUP BY nconst, primary_name, start_year
