WITH r AS (
    SELECT split_part(path, '/', 2) AS period,
           string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), '	') AS parts
    FROM community_records
), v AS (
    SELECT period, parts, CASE WHEN len(parts) = 2 AND regexp_full_match(trim(parts[2]), '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(parts[2]) AS BIGINT) END AS n
    FROM r
)
SELECT period, parts[1] AS community, CAST(sum(n) AS BIGINT) AS total, CAST(sum(n*n) AS BIGINT) AS sum_sq FROM v WHERE n IS NOT NULL GROUP BY ALL
