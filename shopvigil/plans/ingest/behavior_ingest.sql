-- uses: parsed_behavior
SELECT * FROM parsed_behavior
