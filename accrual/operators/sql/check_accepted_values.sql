-- Each distinct value outside its accepted list; NULL passes.
select 'stg_customers' as model, 'default_billing_method' as column_name, default_billing_method as value_field, count(*) as n_records
from customers where default_billing_method not in ('credit_card', 'debit_card', 'wire') group by default_billing_method
union all
select 'stg_products' as model, 'billing_frequency' as column_name, billing_frequency as value_field, count(*) as n_records
from products where billing_frequency not in ('monthly', 'quarterly', 'annual') group by billing_frequency
union all
select 'stg_subscriptions' as model, 'status' as column_name, status as value_field, count(*) as n_records
from subscriptions where status not in ('active', 'cancelled') group by status
union all
select 'stg_schools' as model, 'use_case' as column_name, use_case as value_field, count(*) as n_records
from schools where use_case not in ('b2b_course_sellers', 'b2c_course_sellers', 'customer_training', 'corporate_training', 'government_ngos') group by use_case
