-- Interim reviews and the steps of their requests that were delivered within 90 days of them.
SELECT DISTINCT l.agency, l.n_proj, l.n_doc AS review_doc, ppi, e.n_linha AS step_no
FROM invoice_lines l
JOIN request_events e ON e.agency = l.agency AND e.n_proj = l.n_proj AND e.n_doc = ppi
WHERE familia = 'appi' AND regexp_full_match(l.n_doc, '\d{1,9}(_\d{1,9})?') AND e.n_linha IS NOT NULL
  AND e.loaded_at BETWEEN l.loaded_at - INTERVAL 90 DAYS AND l.loaded_at + INTERVAL 90 DAYS
