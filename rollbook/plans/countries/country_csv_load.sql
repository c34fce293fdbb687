SELECT * FROM ${countries/parsed_lines}
