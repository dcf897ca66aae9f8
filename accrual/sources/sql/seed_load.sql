-- Rows read per source.
select 'invoices' as table_name, count(*) as row_count from invoices
union all select 'subscriptions', count(*) from subscriptions
union all select 'customers', count(*) from customers
union all select 'schools', count(*) from schools
union all select 'products', count(*) from products
