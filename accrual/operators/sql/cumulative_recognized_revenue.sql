-- Monthly and running recognized revenue per use case.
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
    select m.month, x.subscription_id, sign(x.amount_usd) * ((2 * (abs(x.amount_usd) * 100)::hugeint
               * (least(x.billing_end_date, last_day(m.month)) - greatest(x.billing_start_date, m.month) + 1)::hugeint
               * 1000000000::hugeint + (x.billing_end_date - x.billing_start_date + 1)::hugeint)
               // (2 * (x.billing_end_date - x.billing_start_date + 1)::hugeint)) as units
    from spine m join cur x on x.billing_start_date <= last_day(m.month) and x.billing_end_date >= m.month
      and x.billing_end_date >= x.billing_start_date and x.amount_usd is not null
),
uc as (select s.subscription_id, sc.use_case from subscriptions s left join schools sc on sc.school_id = s.school_id),
g as (select uc.use_case, sl.month, sum(units) as units from sl left join uc on uc.subscription_id = sl.subscription_id group by all),
firsts as (select use_case, min(month) as f from g group by use_case),
grid as (select use_case, unnest(generate_series(f, (select max(month) from g), interval 1 month))::date as month from firsts),
filled as (select grid.use_case, grid.month, coalesce(g.units, 0) as units
           from grid left join g on g.use_case is not distinct from grid.use_case and g.month = grid.month)
select use_case, month, (sign(units) * ((abs(units) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2) as mrr_usd,
       (sign(sum(units) over (partition by use_case order by month rows between unbounded preceding and current row)) * ((abs(sum(units) over (partition by use_case order by month rows between unbounded preceding and current row)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2) as cumulative_usd
from filled
