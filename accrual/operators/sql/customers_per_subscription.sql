-- Distinct paying accounts per subscription.
select subscription_id, count(distinct customer_id) as custs from invoices group by subscription_id order by custs desc
