-- uses: headline_rankings as stored, refreshed_rankings as released
SELECT
    coalesce(n.analysis, o.analysis) AS analysis, coalesce(n.decade, o.decade) AS decade,
    coalesce(n.item, o.item) AS item, coalesce(n.primary_name, o.primary_name) AS primary_name,
    o.place AS old_place, n.place AS new_place, o.score AS old_score, n.score AS new_score,
    CASE
        WHEN o.place IS NULL THEN 'entered'
        WHEN n.place IS NULL THEN 'left'
        WHEN n.place < o.place THEN 'rose'
        WHEN n.place > o.place THEN 'fell'
        ELSE 'held'
    END AS movement
FROM stored o
FULL JOIN released n
    ON o.analysis = n.analysis AND o.decade IS NOT DISTINCT FROM n.decade AND o.item = n.item
