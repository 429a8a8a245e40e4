-- The form of each project that has exactly one, with its applicant and consultant; missing ones are null.
-- uses: tax_numbers
SELECT a.*, p.nif AS applicant, p.kind AS applicant_kind, c.nif AS consultant, c.kind AS consultant_kind
FROM applications a
LEFT JOIN tax_numbers p ON p.raw = a.nif_promotor
LEFT JOIN tax_numbers c ON c.raw = a.nif_consultora
QUALIFY count(*) OVER (PARTITION BY agency, n_proj) = 1
