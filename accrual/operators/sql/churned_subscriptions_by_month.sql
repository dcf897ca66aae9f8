-- Cancelled subscriptions by the month of their last billed day, with lost MRR.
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
      and x.billing_end_date >= x.billing_start_date 
),
lastb as (select subscription_id, date_trunc('month', max(billing_end_date))::date as churn_month from cur
          where amount_usd > 0 and billing_start_date is not null and billing_end_date >= billing_start_date
            and subscription_id is not null
          group by subscription_id),
ch as (select l.* from lastb l where exists (select 1 from subscriptions s where s.subscription_id = l.subscription_id and s.status = 'cancelled')),
lost as (select ch.churn_month, ch.subscription_id, sum(sl.units) as units
         from ch left join sl on sl.subscription_id = ch.subscription_id and sl.month = ch.churn_month group by all)
select churn_month, count(*) as churned_subscriptions, (sign(coalesce(sum(units), 0)) * ((abs(coalesce(sum(units), 0)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2) as lost_mrr
from lost group by churn_month
