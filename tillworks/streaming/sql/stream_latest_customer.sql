-- uses: amended_extract
-- uses: checked_rows run=new_ source=amended
-- uses: silver_tables run=new_
FROM new_silver_customers
