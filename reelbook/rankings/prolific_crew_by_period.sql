-- uses: period_credits
WITH standings AS (
    SELECT
        period_start,
        row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, primary_name, nconst)
            AS place,
        nconst, primary_name, count(*) AS contributions
    FROM period_credits JOIN name_basics USING (nconst)
    WHERE primary_name IS NOT NULL
    GROUP BY period_start, nconst, primary_name
)
SELECT later.* REPLACE (later.place::INTEGER AS place), earlier.place AS previous_place
FROM standings later
LEFT JOIN standings earlier
    ON earlier.nconst = later.nconst AND earlier.period_start = later.period_start - 10
WHERE later.place <= 10
