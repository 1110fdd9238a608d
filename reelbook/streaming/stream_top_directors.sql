-- uses: stream_latest_ratings as title_ratings, top_directors
SELECT * FROM top_directors
