SELECT * FROM ${countries/parsed_lines} WHERE status <> 'malformed'
