-- One row per distinct (invoice_id, loaded_at), all columns unchanged.
select distinct * from invoices
