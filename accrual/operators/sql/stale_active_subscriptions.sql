-- Active subscriptions with no usable positive invoice reaching 2025-12-01.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
last as (select subscription_id, max(billing_end_date) as last_billed from cur
         where amount_usd > 0 and billing_start_date is not null and billing_end_date >= billing_start_date
         group by subscription_id)
select s.subscription_id, s.start_date, s.billed_until_date, l.last_billed
from subscriptions s left join last l on l.subscription_id = s.subscription_id
where s.status = 'active' and (l.last_billed is null or l.last_billed < date '2025-12-01')
