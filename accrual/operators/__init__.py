"""DataFrame operators: staging, versions, enrichment, amortization, marts and reports."""
