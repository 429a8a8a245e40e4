-- The partner rows that have a tax number, repeats included.
-- uses: tax_numbers
SELECT agency, n_proj, t.nif FROM application_details d JOIN tax_numbers t ON t.raw = d.nif WHERE topico = 'socio'
