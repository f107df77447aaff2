-- The including statement's table `raw`, with its `raw_text` stripped, in ASCII digits and as a number.
SELECT *, try_cast(digits AS BIGINT) AS number
FROM (
    SELECT *,
        regexp_replace(raw_text, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS stripped,
        CASE WHEN regexp_full_match(stripped, '[0-9]+') THEN stripped
            -- Unicode lists the digits of every script in runs from zero to nine.
            WHEN regexp_full_match(stripped, '\p{Nd}+') THEN array_to_string([
                ([back FOR back IN range(1, 52)
                    IF NOT regexp_matches(chr(greatest(unicode(digit) - back, 1)::INT), '\p{Nd}')][1] - 1) % 10
                FOR digit IN regexp_extract_all(stripped, '.')], '')
        END AS digits
    FROM raw
)
