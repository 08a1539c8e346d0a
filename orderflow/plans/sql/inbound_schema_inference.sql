WITH members AS (
    SELECT *, kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        kind IN ('BIGINT', 'UBIGINT') AND try_cast(written AS BIGINT) IS NOT NULL AS is_integer
    FROM json_members
)
SELECT field_name,
    CASE WHEN bool_and(is_integer) FILTER (kind <> 'NULL') THEN 'bigint'
         WHEN bool_and(is_number) FILTER (kind <> 'NULL') THEN 'double'
         WHEN bool_and(kind = 'BOOLEAN') FILTER (kind <> 'NULL') THEN 'boolean'
         WHEN bool_and(kind = 'OBJECT') FILTER (kind <> 'NULL') THEN 'struct'
         WHEN bool_and(kind = 'ARRAY') FILTER (kind <> 'NULL') THEN 'array'
         ELSE 'string' END AS inferred_type,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (is_integer) AS integer_count,
    count(*) FILTER (is_number AND NOT is_integer) AS decimal_count,
    count(*) FILTER (kind = 'BOOLEAN') AS boolean_count,
    count(*) FILTER (kind = 'VARCHAR') AS string_count,
    count(*) FILTER (kind = 'OBJECT') AS object_count,
    count(*) FILTER (kind = 'ARRAY') AS array_count,
    min(landed_at) AS first_seen
FROM members
GROUP BY field_name
