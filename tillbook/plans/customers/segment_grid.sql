-- The segment of each pair of recency and frequency scores.
SELECT r_score, unnest(f_scores) AS f_score, segment
FROM (
    SELECT unnest(r_scores) AS r_score, f_scores, segment
    FROM (VALUES
        ([4, 5], [4, 5], 'Champions'),
        ([4, 5], [3], 'Loyal customers'),
        ([3], [3, 4, 5], 'Loyal customers'),
        ([4, 5], [1, 2], 'New customers'),
        ([1, 2], [3, 4, 5], 'At risk'),
        ([1, 2, 3], [1, 2], 'Needs attention')
    ) AS blocks(r_scores, f_scores, segment)
)
