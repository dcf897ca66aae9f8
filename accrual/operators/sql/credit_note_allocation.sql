-- Credit notes against invoices: stretches of two running totals that overlap, compared pair by pair.
with queue as (
    select subscription_id, invoice_id, amount_usd < 0 as is_credit, abs(amount_usd)::decimal(38,2) as usd,
           sum(abs(amount_usd)) over (partition by subscription_id, amount_usd < 0
                                      order by billing_start_date nulls last, invoice_id)::decimal(38,2) as upto
    from (select * from invoices
          qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1)
    where subscription_id is not null and amount_usd <> 0
),
matched as (
    select c.invoice_id as credit_invoice_id, i.invoice_id, c.subscription_id,
           least(c.upto, i.upto) - greatest(c.upto - c.usd, i.upto - i.usd) as credited_usd
    from queue c join queue i using (subscription_id)
    where c.is_credit and not i.is_credit and c.upto - c.usd < i.upto and i.upto - i.usd < c.upto
)
select * from matched
union all
select c.invoice_id, null, c.subscription_id, c.usd - coalesce(sum(m.credited_usd), 0)
from queue c left join matched m on m.credit_invoice_id = c.invoice_id
where c.is_credit
group by c.invoice_id, c.subscription_id, c.usd
having c.usd > coalesce(sum(m.credited_usd), 0)
