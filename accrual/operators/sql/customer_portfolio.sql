-- Distinct subscriptions and products per account.
select customer_id, count(distinct subscription_id) as subscriptions, count(distinct product_id) as products from invoices group by customer_id
