-- The last entry for each code of the activity, region and typo lists.
SELECT lista, codigo, texto, grupo
FROM lookup_lists
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY lista, codigo)
