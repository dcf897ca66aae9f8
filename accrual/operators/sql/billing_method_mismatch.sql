-- Subscription and account pairs whose billing methods disagree.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
pairs as (
    select subscription_id, customer_id, count(*) as invoices, sum(amount_usd)::decimal(38,2) as net_amount_usd
    from cur where subscription_id is not null and customer_id is not null group by all
)
select p.subscription_id, p.customer_id, s.billing_method, c.default_billing_method, p.invoices, p.net_amount_usd
from pairs p
join subscriptions s on s.subscription_id = p.subscription_id
join (select distinct customer_id, default_billing_method from customers) c on c.customer_id = p.customer_id
where s.billing_method <> c.default_billing_method
