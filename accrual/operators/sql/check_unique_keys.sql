-- Non-NULL primary-key values on more than one row, per staged source.
select 'stg_invoices' as model, 'invoice_id' as column_name, invoice_id as unique_field, count(*) as n_records
from invoices where invoice_id is not null group by invoice_id having count(*) > 1
union all
select 'stg_customers', 'customer_id', customer_id, count(*) from customers
where customer_id is not null group by customer_id having count(*) > 1
union all
select 'stg_products', 'product_id', product_id, count(*) from products
where product_id is not null group by product_id having count(*) > 1
union all
select 'stg_subscriptions', 'subscription_id', subscription_id, count(*) from subscriptions
where subscription_id is not null group by subscription_id having count(*) > 1
union all
select 'stg_schools', 'school_id', school_id, count(*) from schools
where school_id is not null group by school_id having count(*) > 1
