"""DataFrame operators: keys and checks, validation, normalisation, marts,
data-quality audits, reports, sketches and workbook handling."""
