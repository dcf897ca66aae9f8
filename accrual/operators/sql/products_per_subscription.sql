-- Distinct products per subscription.
select subscription_id, count(distinct product_id) as products from invoices group by subscription_id order by products desc
