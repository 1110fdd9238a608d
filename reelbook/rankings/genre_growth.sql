-- uses: growth_by_genre
SELECT place, genre, growth FROM growth_by_genre WHERE place <= 5
