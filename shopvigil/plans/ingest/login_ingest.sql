-- uses: parsed_login
SELECT * FROM parsed_login
