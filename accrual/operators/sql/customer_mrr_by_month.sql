-- MRR per account and month over current versions.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
spine as (
    select unnest(generate_series(date_trunc('month', min(billing_start_date)),
                                  date_trunc('month', max(billing_end_date)),
                                  interval 1 month))::date as month
    from cur
),
sl as (
    select m.month, x.customer_id, sign(x.amount_usd) * ((2 * (abs(x.amount_usd) * 100)::hugeint
               * (least(x.billing_end_date, last_day(m.month)) - greatest(x.billing_start_date, m.month) + 1)::hugeint
               * 1000000000::hugeint + (x.billing_end_date - x.billing_start_date + 1)::hugeint)
               // (2 * (x.billing_end_date - x.billing_start_date + 1)::hugeint)) as units
    from spine m join cur x on x.billing_start_date <= last_day(m.month) and x.billing_end_date >= m.month
      and x.billing_end_date >= x.billing_start_date and x.amount_usd is not null
),
cmm as (
    select customer_id, month, (sign(sum(units)) * ((abs(sum(units)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2) as mrr_usd
    from sl where customer_id is not null group by customer_id, month
)
select customer_id, month, mrr_usd from cmm
