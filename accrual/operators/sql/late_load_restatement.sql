-- Per month: MRR as closed five days after month end versus from all rows.
with v as (
    select distinct * from invoices
),
vv as (
    select *, lead(loaded_at) over (partition by invoice_id order by loaded_at) as next_load from v
),
spine as (
    select unnest(generate_series(date_trunc('month', min(billing_start_date)),
                                  date_trunc('month', max(billing_end_date)),
                                  interval 1 month))::date as month
    from vv
),
sl as (
    select m.month, sign(x.amount_usd) * ((2 * (abs(x.amount_usd) * 100)::hugeint
               * (least(x.billing_end_date, last_day(m.month)) - greatest(x.billing_start_date, m.month) + 1)::hugeint
               * 1000000000::hugeint + (x.billing_end_date - x.billing_start_date + 1)::hugeint)
               // (2 * (x.billing_end_date - x.billing_start_date + 1)::hugeint)) as units,
           x.loaded_at < (m.month + interval 1 month + interval 5 day)
             and (x.next_load is null or x.next_load >= (m.month + interval 1 month + interval 5 day)) as in_closed,
           x.next_load is null as in_final
    from spine m join vv x on x.billing_start_date <= last_day(m.month) and x.billing_end_date >= m.month
      and x.billing_end_date >= x.billing_start_date
)
select month, coalesce((sign(sum(units) filter (where in_closed)) * ((abs(sum(units) filter (where in_closed)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2), 0)::decimal(38,2) as closed_mrr,
       coalesce((sign(sum(units) filter (where in_final)) * ((abs(sum(units) filter (where in_final)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2), 0)::decimal(38,2) as final_mrr,
       (coalesce((sign(sum(units) filter (where in_final)) * ((abs(sum(units) filter (where in_final)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2), 0)
        - coalesce((sign(sum(units) filter (where in_closed)) * ((abs(sum(units) filter (where in_closed)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2), 0))::decimal(38,2) as restatement
from sl where in_closed or in_final group by month
