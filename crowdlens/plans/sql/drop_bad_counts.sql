WITH r AS (
    SELECT split_part(path, '/', 2) AS period,
           string_split(regexp_replace(value, '^\s+|\s+$', '', 'g'), ',') AS parts
    FROM pair_records
), v AS (
    SELECT period, parts, CASE WHEN len(parts) = 3 AND regexp_full_match(trim(parts[3]), '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(parts[3]) AS BIGINT) END AS n
    FROM r
)
SELECT period, parts[1] AS author, parts[2] AS community, n FROM v WHERE n IS NOT NULL
