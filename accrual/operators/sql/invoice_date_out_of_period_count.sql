-- Count of invoice rows dated outside their billing period.
select count(*) as count from invoices
where invoice_date < billing_start_date or invoice_date > billing_end_date
