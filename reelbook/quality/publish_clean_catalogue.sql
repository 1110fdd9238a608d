-- uses: kept_titles
WITH lists AS (
    SELECT kept AS id, 'directors' AS list, tconst, string_split(directors, ',') AS items
    FROM title_crew JOIN kept_titles USING (tconst)
    UNION ALL
    SELECT kept, 'writers', tconst, string_split(writers, ',')
    FROM title_crew JOIN kept_titles USING (tconst)
    UNION ALL
    SELECT nconst, 'known_for', '', string_split(known_for_titles, ',') FROM name_basics
),
mentions AS (
    SELECT id, list, tconst, unnest(items) AS item, generate_subscripts(items, 1) AS n FROM lists
),
resolved AS (
    SELECT id, list, if(list = 'known_for', k.kept, p.nconst) AS target, min((m.tconst, n)) AS first
    FROM mentions m
    LEFT JOIN kept_titles k ON k.tconst = item
    LEFT JOIN name_basics p ON p.nconst = item
    WHERE item <> ''
    GROUP BY ALL
),
texts AS (SELECT id, list, string_agg(target, ',' ORDER BY first) AS text FROM resolved GROUP BY ALL),
fields AS (
    SELECT 'title_basics' AS table_name, [
        tconst, title_type, primary_title, original_title, is_adult::VARCHAR, start_year::VARCHAR,
        end_year::VARCHAR, runtime_minutes::VARCHAR, genres
    ] AS f
    FROM title_basics JOIN kept_titles USING (tconst) WHERE tconst = kept
    UNION ALL
    SELECT 'title_ratings', [kept, average_rating::VARCHAR, num_votes::VARCHAR]
    FROM title_ratings JOIN kept_titles USING (tconst)
    QUALIFY row_number() OVER (PARTITION BY kept ORDER BY num_votes DESC, tconst) = 1
    UNION ALL
    SELECT DISTINCT 'title_crew', [kept, d.text, w.text]
    FROM title_crew JOIN kept_titles USING (tconst)
    LEFT JOIN texts d ON d.id = kept AND d.list = 'directors'
    LEFT JOIN texts w ON w.id = kept AND w.list = 'writers'
    UNION ALL
    SELECT 'name_basics',
        [nconst, primary_name, birth_year::VARCHAR, death_year::VARCHAR, primary_profession, text]
    FROM name_basics LEFT JOIN texts ON id = nconst AND list = 'known_for'
)
SELECT table_name, f[1] AS row_id,
    array_to_string(
        [coalesce(regexp_replace(field, '[\t\r\n]', ' ', 'g'), '\N') FOR field IN f], chr(9)
    ) AS raw_line
FROM fields
