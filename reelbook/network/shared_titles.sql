-- Every two people who share a title, in both directions, and how many they share.
-- uses: credits
SELECT x.nconst AS a, y.nconst AS b, count(*) AS titles
FROM credits x JOIN credits y USING (tconst)
WHERE x.nconst <> y.nconst
GROUP BY ALL
