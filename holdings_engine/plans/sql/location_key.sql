SELECT row_id, coalesce(City, '') || ', ' || coalesce(State, '') || ', ' || coalesce(Country, '') AS full_location, regexp_replace(coalesce(City, '') || ', ' || coalesce(State, '') || ', ' || coalesce(Country, ''), '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS lookup_key FROM holdings
