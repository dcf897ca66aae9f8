-- Rows per invoice_id.
select invoice_id, count(*) as count from invoices group by invoice_id order by count desc
