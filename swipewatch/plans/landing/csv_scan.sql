SELECT * EXCLUDE (line_text, verdict) FROM (${typed_lines}) WHERE verdict = 'ok'
