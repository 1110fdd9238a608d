-- uses: period_credits
SELECT * EXCLUDE (titles), count(*) AS people, sum(titles)::BIGINT AS contributions
FROM (
    SELECT
        bool_or(period_start = 1995) AS in_1995_2000, bool_or(period_start = 2005) AS in_2005_2010,
        bool_or(period_start = 2015) AS in_2015_2020, count(*) AS titles
    FROM period_credits
    GROUP BY nconst
)
GROUP BY ALL
