-- uses: crew_leaderboard
SELECT place::INTEGER AS place, nconst, primary_name, contributions
FROM crew_leaderboard
WHERE place <= 10
