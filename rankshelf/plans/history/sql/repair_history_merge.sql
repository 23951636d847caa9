-- uses: ingest_landed_runs
SELECT * FROM positions ANTI JOIN ingest_landed_runs USING (created_at, city, query, position)
UNION ALL
SELECT * FROM ingest_landed_runs
