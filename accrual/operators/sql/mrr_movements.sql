-- Monthly MRR bridge by movement type, from a dense account-by-month grid.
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
),
bounds as (select min(month) as lo, max(month) as hi from cmm),
cal as (select unnest(generate_series(lo, hi, interval 1 month))::date as month from bounds),
accts as (select distinct customer_id from cmm),
grid as (select a.customer_id, cal.month, greatest(coalesce(c.mrr_usd, 0), 0) as v
         from accts a cross join cal left join cmm c on c.customer_id = a.customer_id and c.month = cal.month),
seq as (select customer_id, month, v as x,
               lag(v) over (partition by customer_id order by month) as p,
               max(v) over (partition by customer_id order by month rows between unbounded preceding and 1 preceding) as prior_max
        from grid),
mv as (select month, x, p,
              case when p = 0 and x > 0 and coalesce(prior_max, 0) = 0 then 'new'
                   when p = 0 and x > 0 then 'reactivation'
                   when p > 0 and x > p then 'expansion'
                   when x > 0 and x < p then 'contraction'
                   when p > 0 and x = 0 then 'churn' end as movement
       from seq where p is not null)
select month, movement, count(*) as customers, sum(x - p)::decimal(38,2) as mrr_change
from mv where movement is not null group by month, movement
