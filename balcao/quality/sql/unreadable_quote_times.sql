SELECT
    competitor,
    translate(collected_at, '012345678', '999999999') AS shape,
    count(*) AS quote_count,
    min(collected_at) AS example
FROM (FROM raw_quotes UNION ALL BY NAME FROM quote_updates)
WHERE try_cast(
    regexp_extract(collected_at, '^ *(\d{4}-\d\d-\d\d([ T][\d:.]+)?)(Z|[+-]\d\d:\d\d)? *$', 1)
        AS TIMESTAMP
) IS NULL
GROUP BY competitor, shape
