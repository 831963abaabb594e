-- The column `text` as a double, if it is written as one.
CASE WHEN regexp_full_match(
    text, '\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|inf|Infinity)|NaN|nan)\s*'
) THEN try_cast(trim(text) AS DOUBLE) END
