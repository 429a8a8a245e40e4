-- The profile of every column of the annulment feature table.
-- uses: feature_table_profiles
SELECT * EXCLUDE (table_name) FROM feature_table_profiles WHERE table_name = 'projects'
