-- Highest and lowest positive amount per product.
select product_id, max(amount_usd) as max_amount, min(amount_usd) as min_amount from invoices where amount_usd > 0 group by product_id
