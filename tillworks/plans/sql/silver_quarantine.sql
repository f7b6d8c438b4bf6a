-- uses: checked_rows
-- uses: silver_tables
FROM quarantine
