-- uses: finite_store
SELECT * FROM finite_store WHERE ts IS NOT NULL
