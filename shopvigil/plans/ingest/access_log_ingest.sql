-- uses: parsed_access
SELECT * FROM parsed_access
