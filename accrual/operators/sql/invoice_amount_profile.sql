-- One-row profile of invoice amounts.
select count(*) as total_invoices,
       sum(case when amount_usd < 0 then 1 else 0 end) as credit_notes,
       sum(case when amount_usd = 0 then 1 else 0 end) as zero_amount,
       min(amount_usd) as min_amount, max(amount_usd) as max_amount
from invoices
