-- uses: ingest_landed_runs
SELECT * FROM ingest_landed_runs
