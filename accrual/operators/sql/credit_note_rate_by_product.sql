-- Per product: invoices, credit notes, billed, credited and the credit ratio.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
)
select product_id,
       count(*) filter (where amount_usd > 0) as invoices,
       count(*) filter (where amount_usd < 0) as credit_notes,
       coalesce(sum(amount_usd) filter (where amount_usd > 0), 0)::decimal(38,2) as billed_usd,
       coalesce(-sum(amount_usd) filter (where amount_usd < 0), 0)::decimal(38,2) as credited_usd,
       case when coalesce(sum(amount_usd) filter (where amount_usd > 0), 0) <> 0
            then coalesce(-sum(amount_usd) filter (where amount_usd < 0), 0)::double
                 / sum(amount_usd) filter (where amount_usd > 0)::double end as credit_ratio
from cur where amount_usd is not null and amount_usd <> 0
group by product_id
