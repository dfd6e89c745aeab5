-- Every raw customer row, cleaned by itself. Rows of the export have no arrival.
SELECT
    customer_id,
    raw.customer_name AS original_name,
    array_to_string(
        list_transform(
            string_split(lower(trim(untitled, ' ')), ' '), lambda word: upper(word[1]) || word[2:]
        ),
        ' '
    ) AS customer_name,
    upper(raw.state) AS state,
    state_name,
    region,
    country,
    registered_at,
    arrived_at,
    customer_id IS NOT NULL AND region IS NOT NULL AS is_valid,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY registered_at DESC, raw.customer_name DESC, raw.state DESC, country DESC
    ) AS preference
FROM (
    SELECT *, regexp_replace(customer_name, '^(Sr|Sra|Srta|Dr|Dra)\.[[:space:]]+', '') AS untitled
    FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
) AS raw
LEFT JOIN brazilian_states ON brazilian_states.state = upper(raw.state)
