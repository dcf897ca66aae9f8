-- Invoice rows dated before or after their billing period.
select invoice_id, invoice_date, billing_start_date, billing_end_date
from invoices
where invoice_date < billing_start_date or invoice_date > billing_end_date
