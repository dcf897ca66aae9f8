-- Latest load per invoice_id, all columns unchanged.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
)
select * from cur
