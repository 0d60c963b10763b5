-- uses: loaded_files, bronze_table_names
SELECT * FROM loaded_files SEMI JOIN bronze_table_names USING (entity)
