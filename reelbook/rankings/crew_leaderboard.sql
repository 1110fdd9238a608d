-- uses: period_credits
SELECT
    row_number() OVER (ORDER BY count(*) DESC, primary_name, nconst) AS place,
    rank() OVER (ORDER BY count(*) DESC) AS shared_place,
    nconst, primary_name, count(*) AS contributions
FROM period_credits JOIN name_basics USING (nconst)
WHERE primary_name IS NOT NULL
GROUP BY nconst, primary_name
