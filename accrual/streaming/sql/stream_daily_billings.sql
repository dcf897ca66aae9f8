-- Per issue day over current versions: documents, amounts billed and credit notes.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
)
select invoice_date, count(*) as documents,
       coalesce(sum(amount_usd), 0)::decimal(38,2) as billed_usd,
       count(*) filter (where amount_usd < 0) as credit_notes
from cur where invoice_date is not null group by invoice_date
