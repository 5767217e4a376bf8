WITH l AS (
    SELECT split_part(path, '/', 2) AS period, regexp_replace(value, '^\s+|\s+$', '', 'g') AS line FROM history_records
), u AS (
    SELECT period, string_split(line[strpos(line, ' [ ') + 3 : length(line) - 2], ', ') AS raw
    FROM l WHERE strpos(line, ' [ ') > 0 AND suffix(line, ' ]')
), e AS (SELECT period, string_split(unnest(raw), '=') AS p FROM u),
counts AS (
    SELECT period, p[1] AS community, TRY_CAST(trim(p[2]) AS BIGINT) AS n FROM e
    WHERE len(p) = 2 AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+')
)
SELECT period, community, CAST(sum(n) AS BIGINT) AS total, CAST(sum(n * n) AS BIGINT) AS sum_sq FROM counts GROUP BY ALL
