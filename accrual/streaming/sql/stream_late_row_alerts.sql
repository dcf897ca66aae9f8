-- Distinct rows loaded more than 30 days after their issue date, with whole days late.
select distinct invoice_id, invoice_date, loaded_at,
       date_diff('day', invoice_date::timestamp, loaded_at)::integer as lateness_days
from invoices
where invoice_date is not null and loaded_at > invoice_date::timestamp + interval 30 day
