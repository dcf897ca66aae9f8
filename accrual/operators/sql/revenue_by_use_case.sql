-- Distinct invoices and net revenue per use case.
select sc.use_case, count(distinct i.invoice_id) as invoice_count,
       round(sum(i.amount_usd), 2)::decimal(38,2) as total_revenue_usd
from invoices i
left join subscriptions s on s.subscription_id = i.subscription_id
left join schools sc on sc.school_id = s.school_id
group by sc.use_case
order by total_revenue_usd desc nulls first
