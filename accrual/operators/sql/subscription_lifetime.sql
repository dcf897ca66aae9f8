-- First and last billed day, days covered and net value per subscription.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
p as (select * from cur where amount_usd > 0 and subscription_id is not null
        and billing_start_date is not null and billing_end_date >= billing_start_date),
ordered as (
    select subscription_id, billing_start_date as s, billing_end_date as e,
           max(billing_end_date) over (partition by subscription_id order by billing_start_date, billing_end_date
                                       rows between unbounded preceding and 1 preceding) as prev_max
    from p
),
flagged as (
    select *, sum(case when prev_max is null or s > prev_max + 1 then 1 else 0 end)
                  over (partition by subscription_id order by s, e rows between unbounded preceding and current row) as grp
    from ordered
),
spans as (
    select subscription_id, min(s) as span_start, max(e) as span_end, count(*) as invoices
    from flagged group by subscription_id, grp
),
cover as (select subscription_id, min(span_start) as first_billed, max(span_end) as last_billed,
                 sum(span_end - span_start + 1)::integer as covered_days from spans group by subscription_id),
val as (select subscription_id, sum(amount_usd)::decimal(38,2) as net_value_usd from cur
        where subscription_id is not null group by subscription_id)
select c.subscription_id, s.status, c.first_billed, c.last_billed, c.covered_days, v.net_value_usd
from cover c left join val v using (subscription_id)
left join subscriptions s on s.subscription_id = c.subscription_id
