-- Current versions unusable for revenue, each with its first reason.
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
)
select invoice_id, loaded_at, reason from q where reason is not null
