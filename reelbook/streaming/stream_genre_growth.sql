-- uses: growth_by_genre
SELECT * FROM growth_by_genre
