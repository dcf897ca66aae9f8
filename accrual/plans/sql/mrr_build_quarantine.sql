-- Mart over valid current versions (distinct customer rows).
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
q as (
    select invoice_id, loaded_at,
           case when amount_usd is null then 'missing_amount'
                when billing_start_date is null or billing_end_date is null then 'missing_period'
                when billing_end_date < billing_start_date then 'reversed_period'
                when customer_id is null or subscription_id is null or product_id is null then 'missing_key'
                when not exists (select 1 from customers c where c.customer_id = cur.customer_id) then 'unknown_customer'
                when not exists (select 1 from subscriptions s where s.subscription_id = cur.subscription_id) then 'unknown_subscription'
                when not exists (select 1 from products p where p.product_id = cur.product_id) then 'unknown_product'
           end as reason
    from cur
),
valid as (select cur.* from cur join q using (invoice_id) where q.reason is null),
spine as (
    select unnest(generate_series(date_trunc('month', min(billing_start_date)),
                                  date_trunc('month', max(billing_end_date)),
                                  interval 1 month))::date as month
    from valid
),
enr as (
    select v.*, c.country, sc.use_case
    from valid v
    left join subscriptions s on s.subscription_id = v.subscription_id
    left join schools sc on sc.school_id = s.school_id
    left join (select distinct customer_id, country from customers) c on c.customer_id = v.customer_id
),
sl as (select m.month, x.use_case, x.country, sign(x.amount_usd) * ((2 * (abs(x.amount_usd) * 100)::hugeint
               * (least(x.billing_end_date, last_day(m.month)) - greatest(x.billing_start_date, m.month) + 1)::hugeint
               * 1000000000::hugeint + (x.billing_end_date - x.billing_start_date + 1)::hugeint)
               // (2 * (x.billing_end_date - x.billing_start_date + 1)::hugeint)) as units from spine m join enr x on x.billing_start_date <= last_day(m.month) and x.billing_end_date >= m.month
      and x.billing_end_date >= x.billing_start_date)
select month, use_case, country, (sign(sum(units)) * ((abs(sum(units)) + 500000000::hugeint) // 1000000000::hugeint) / 100)::decimal(38,2) as mrr_usd from sl group by all
