-- Every title once per genre, with its decade.
SELECT DISTINCT *, CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade
FROM (SELECT *, unnest(string_split(genres, ',')) AS genre FROM title_basics)
WHERE genre <> ''
