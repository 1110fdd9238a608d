-- The credits of the three ranking periods.
-- uses: credits
SELECT credits.*, period_start
FROM credits
JOIN (VALUES (1995, 2000), (2005, 2010), (2015, 2020)) AS periods (period_start, period_end)
    ON start_year BETWEEN period_start AND period_end
