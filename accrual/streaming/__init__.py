"""Structured Streaming jobs over the invoice feed."""

from accrual.streaming.invoices import (
    daily_billings_table, ingest_invoices, invoice_stream, late_row_alerts, late_rows,
    maintain_daily_billings, maintain_monthly_mrr, monthly_mrr_table, version_sets,
)

__all__ = [
    "daily_billings_table", "ingest_invoices", "invoice_stream", "late_row_alerts", "late_rows",
    "maintain_daily_billings", "maintain_monthly_mrr", "monthly_mrr_table", "version_sets",
]
