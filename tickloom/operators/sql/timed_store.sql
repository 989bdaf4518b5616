-- uses: parsed_store
SELECT * FROM parsed_store WHERE ts IS NOT NULL
