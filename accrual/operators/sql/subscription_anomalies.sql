-- Subscriptions whose invoices start later or end later than the subscription (the later-start filter).
with env as (
    select s.subscription_id, s.start_date, s.billed_until_date,
           min(i.billing_start_date) as first_invoice_start,
           max(i.billing_end_date) as last_invoice_end
    from subscriptions s left join invoices i on i.subscription_id = s.subscription_id
    group by s.subscription_id, s.start_date, s.billed_until_date
)
select subscription_id, start_date as sub_start, billed_until_date as sub_end,
       first_invoice_start, last_invoice_end,
       case when first_invoice_start < start_date then 'invoice starts before subscription' else 'ok' end as start_check,
       case when last_invoice_end > billed_until_date then 'invoice ends after subscription' else 'ok' end as end_check
from env
where first_invoice_start > start_date or last_invoice_end > billed_until_date
order by subscription_id
