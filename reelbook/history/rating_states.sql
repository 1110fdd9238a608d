-- The stored ratings and all updates as one list; the stored ones have no time.
SELECT tconst, average_rating, num_votes, published_at, update_id FROM rating_updates
UNION ALL
SELECT tconst, average_rating, num_votes, NULL, NULL FROM title_ratings
