-- Whole cents per invoice and month; left-over cents go to the largest cut-off fractions.
with billed as (
    select x.invoice_id, x.amount_usd, x.billing_start_date as s, x.billing_end_date as e,
           (select min(country) from customers c where c.customer_id = x.customer_id) as country,
           (select h.use_case from subscriptions u join schools h using (school_id)
            where u.subscription_id = x.subscription_id) as use_case,
           (abs(x.amount_usd) * 100)::hugeint as cents
    from (select * from invoices
          qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1) x
    where x.amount_usd is not null and x.billing_end_date >= x.billing_start_date
),
shares as (
    select *, least(e, last_day(month)) - greatest(s, month) + 1 as days, e - s + 1 as period
    from (select *, unnest(generate_series(date_trunc('month', s), e, interval 1 month))::date as month from billed)
),
cut as (
    select *, cents * days // period as whole, cents * days % period as fraction,
           row_number() over (partition by invoice_id order by cents * days % period desc, month) as place
    from shares
)
select invoice_id, month, country, use_case, days::int as days_in_month,
       (sign(amount_usd) * (whole + case when place <= cents - sum(whole) over (partition by invoice_id)
                                         then 1 else 0 end) / 100)::decimal(18,2) as mrr_usd
from cut
