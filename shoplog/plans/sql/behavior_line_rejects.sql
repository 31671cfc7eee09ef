WITH s AS (SELECT src_file, line_no, value, string_split(regexp_replace(value, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ',') AS p FROM behavior_lines),
t AS (SELECT src_file, line_no, value, CASE WHEN len(p) <> 5 THEN 'fields'
         WHEN p[4] IS NULL OR p[4] NOT IN ('pv', 'cart', 'fav', 'buy') THEN 'behavior'
         WHEN NOT coalesce((CASE WHEN regexp_full_match(p[5], '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(p[5], '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END) BETWEEN -62135596800 AND 253402271999, false) THEN 'ts'
    END AS reason FROM s)
SELECT * FROM t WHERE reason IS NOT NULL
