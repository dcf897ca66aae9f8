-- Earliest billing start and latest billing end.
select min(billing_start_date) as earliest_start, max(billing_end_date) as latest_end from invoices
