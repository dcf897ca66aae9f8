-- Child rows whose non-NULL key has no parent row.
select 'stg_invoices' as model, 'customer_id' as column_name, x.customer_id as from_field
from invoices x where x.customer_id is not null
  and not exists (select 1 from customers y where y.customer_id = x.customer_id)
union all
select 'stg_invoices' as model, 'subscription_id' as column_name, x.subscription_id as from_field
from invoices x where x.subscription_id is not null
  and not exists (select 1 from subscriptions y where y.subscription_id = x.subscription_id)
union all
select 'stg_invoices' as model, 'product_id' as column_name, x.product_id as from_field
from invoices x where x.product_id is not null
  and not exists (select 1 from products y where y.product_id = x.product_id)
union all
select 'stg_subscriptions' as model, 'school_id' as column_name, x.school_id as from_field
from subscriptions x where x.school_id is not null
  and not exists (select 1 from schools y where y.school_id = x.school_id)
