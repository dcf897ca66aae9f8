-- Each current credit note with the containing positive invoice (latest start, then greatest id).
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
c as (select * from cur where amount_usd < 0),
cand as (
    select c.invoice_id as cid, o.invoice_id as oid, o.amount_usd as oamt,
           row_number() over (partition by c.invoice_id order by o.billing_start_date desc, o.invoice_id desc) as r
    from c join cur o on o.subscription_id = c.subscription_id and o.amount_usd > 0
     and c.billing_start_date is not null and c.billing_end_date is not null
     and o.billing_start_date <= c.billing_start_date and c.billing_end_date <= o.billing_end_date
)
select c.invoice_id as credit_invoice_id, c.subscription_id, c.amount_usd as credit_amount,
       k.oid as original_invoice_id, k.oamt as original_amount,
       -c.amount_usd::double / k.oamt::double as credited_share
from c left join (select * from cand where r = 1) k on k.cid = c.invoice_id
