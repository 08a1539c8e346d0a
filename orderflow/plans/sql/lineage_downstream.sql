WITH RECURSIVE
edges AS (
    SELECT unnest(list_distinct(details.inputs)) AS source, dataset AS target
    FROM definitions
    WHERE is_latest
),
-- Breadth-first search: each step holds the datasets that are first reached after that many hops.
steps(source, hops, frontier, seen) AS (
    SELECT DISTINCT source, 0, [source], [source] FROM edges
    UNION ALL
    SELECT s.source, hops + 1, list(DISTINCT target), seen || list(DISTINCT target)
    FROM (SELECT *, unnest(frontier) AS via FROM steps) s
    JOIN edges e ON e.source = via AND NOT list_contains(seen, target)
    GROUP BY s.source, hops, seen
)
SELECT source AS source_dataset, unnest(frontier) AS target_dataset, hops
FROM steps
WHERE hops > 0
