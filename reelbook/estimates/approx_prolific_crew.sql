-- uses: period_credits
SELECT nconst, count(*) AS contributions
FROM period_credits
GROUP BY nconst
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
