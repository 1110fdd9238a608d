-- DuckDB's upper() maps one letter to one letter, so the sharp s is expanded by hand.
-- uses: role_credits
WITH directed AS (
    SELECT tconst, list(nconst ORDER BY nconst) AS directors
    FROM role_credits
    WHERE crew_role = 'director'
    GROUP BY tconst
),
named AS (
    SELECT *, upper(replace(regexp_replace(trim(primary_title, ' '), ' +', ' ', 'g'), 'ß', 'ss'))
        AS plain_name
    FROM title_basics
)
SELECT tconst, min(tconst) OVER copies AS kept_tconst, count(*) OVER copies AS group_size
FROM named JOIN directed USING (tconst)
WHERE plain_name <> '' AND title_type IS NOT NULL AND start_year IS NOT NULL
WINDOW copies AS (PARTITION BY plain_name, title_type, start_year, directors)
QUALIFY group_size > 1
