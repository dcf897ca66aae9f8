-- Rows of the four chained left joins and how many find each dimension.
select count(*) as total_invoices,
       count(s.subscription_id) as matched_subscriptions,
       count(p.product_id) as matched_products,
       count(sc.school_id) as matched_schools,
       count(c.customer_id) as matched_customers
from invoices i
left join subscriptions s on s.subscription_id = i.subscription_id
left join schools sc on sc.school_id = s.school_id
left join customers c on c.customer_id = i.customer_id
left join products p on p.product_id = i.product_id
