-- uses: parsed_order
SELECT * FROM parsed_order
