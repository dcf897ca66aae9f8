-- Pairs of positive current invoices of a subscription sharing billing days.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
p as (select * from cur where amount_usd > 0 and subscription_id is not null
        and billing_start_date is not null and billing_end_date >= billing_start_date)
select a.subscription_id, a.invoice_id as invoice_id_a, b.invoice_id as invoice_id_b,
       (least(a.billing_end_date, b.billing_end_date) - greatest(a.billing_start_date, b.billing_start_date) + 1)::integer as overlap_days
from p a join p b on a.subscription_id = b.subscription_id and a.invoice_id < b.invoice_id
where greatest(a.billing_start_date, b.billing_start_date) <= least(a.billing_end_date, b.billing_end_date)
