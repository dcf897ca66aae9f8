-- Overlaps of each positive invoice with the others of its subscription, counted pair by pair.
with billed as (
    select invoice_id, subscription_id, billing_start_date as s, billing_end_date as e
    from (select * from invoices
          qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1)
    where amount_usd > 0 and subscription_id is not null and billing_end_date >= billing_start_date
)
select a.invoice_id, a.subscription_id, count(b.invoice_id) as overlapping_invoices,
       coalesce(sum(least(a.e, b.e) - greatest(a.s, b.s) + 1) filter (b.invoice_id is not null), 0)::bigint as overlap_days
from billed a
left join billed b on a.subscription_id = b.subscription_id and a.invoice_id <> b.invoice_id
                  and a.s <= b.e and b.s <= a.e
group by all
