-- Month-end billed to date, recognized to date and deferred balance over current versions.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
u as (select * from cur where amount_usd is not null and invoice_date is not null
        and billing_start_date is not null and billing_end_date >= billing_start_date),
spine as (
    select unnest(generate_series(date_trunc('month', min(billing_start_date)),
                                  date_trunc('month', max(billing_end_date)),
                                  interval 1 month))::date as month
    from u
),
sl as (select m.month, sign(x.amount_usd) * ((2 * (abs(x.amount_usd) * 100)::hugeint
               * (least(x.billing_end_date, last_day(m.month)) - greatest(x.billing_start_date, m.month) + 1)::hugeint
               * 1000000000::hugeint + (x.billing_end_date - x.billing_start_date + 1)::hugeint)
               // (2 * (x.billing_end_date - x.billing_start_date + 1)::hugeint)) as units from spine m join u x on x.billing_start_date <= last_day(m.month) and x.billing_end_date >= m.month
      and x.billing_end_date >= x.billing_start_date),
rec as (select month, sum(units) as units from sl group by month),
bil as (select date_trunc('month', invoice_date)::date as month, sum(amount_usd * 100)::hugeint as cents
        from u group by 1),
bounds as (select min(month) as lo, max(month) as hi from (select month from rec union all select month from bil)),
cal as (select unnest(generate_series(lo, hi, interval 1 month))::date as month from bounds),
run as (
    select cal.month,
           sum(coalesce(bil.cents, 0)) over (order by cal.month) as b_cents,
           sum(coalesce(rec.units, 0)) over (order by cal.month) as r_units
    from cal left join bil using (month) left join rec using (month)
)
select month, (b_cents / 100)::decimal(38,2) as billed_to_date,
       (sign(r_units) * ((abs(r_units) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2) as recognized_to_date,
       (sign((b_cents * 1000000000 - r_units)) * ((abs((b_cents * 1000000000 - r_units)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2) as deferred_balance
from run
