-- Distinct invoices and net revenue per subscription status.
select s.status, count(distinct i.invoice_id) as invoice_count,
       round(sum(i.amount_usd), 2)::decimal(38,2) as total_revenue
from invoices i left join subscriptions s on s.subscription_id = i.subscription_id
group by s.status
