-- Each line of the three files with its verdict and, if it is sound, its non-empty fields by header name.
WITH split AS (
    SELECT *, string_split(header_text, ',') AS names,
           [regexp_replace(piece[:-2], '^"(.*)"$', '\1', 's')
            FOR piece IN regexp_extract_all(line_text || ',', '(?:[^,"]|"[^"]*")*,')] AS texts
    FROM csv_lines
    WHERE file_name IN ('transactions.csv', 'customers.csv', 'terminals.csv')
), cells AS (
    SELECT line_id, unnest(names) AS name, nullif(unnest(texts), '') AS text
    FROM split
    WHERE len(names) = len(texts) AND len(string_split(line_text, '"')) % 2 = 1
), checked AS (
    SELECT line_id, map(list(name), list(text)) AS field, bool_and(CASE
        WHEN text IS NULL THEN true
        WHEN name = 'TX_DATETIME'
            THEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
             AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        WHEN name = 'available_terminals'
            THEN regexp_full_match(text, '\[(-?\d+(, -?\d+)*)?\]')
             AND list_count(try_cast(text AS BIGINT[])) = len(regexp_extract_all(text, '\d+'))
        WHEN regexp_matches(name, '^(TX_AMOUNT|x_|y_|mean_|std_)')
            THEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        ELSE regexp_full_match(text, '-?\d+(\.0)?') AND try_cast(text AS BIGINT) IS NOT NULL
    END) AS is_typed
    FROM cells
    GROUP BY line_id
)
SELECT line_id, batch_name, file_name, line_text,
       CASE WHEN is_typed THEN 'ok' WHEN NOT is_typed THEN 'bad_value' ELSE 'field_count' END AS verdict,
       CASE WHEN is_typed THEN field END AS field
FROM split LEFT JOIN checked USING (line_id)
