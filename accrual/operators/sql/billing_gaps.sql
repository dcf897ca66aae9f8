-- Uncovered day ranges between a subscription's spans.
with cur as (
    select * from invoices
    qualify row_number() over (partition by invoice_id order by loaded_at desc) = 1
),
p as (select * from cur where amount_usd > 0 and subscription_id is not null
        and billing_start_date is not null and billing_end_date >= billing_start_date),
ordered as (
    select subscription_id, billing_start_date as s, billing_end_date as e,
           max(billing_end_date) over (partition by subscription_id order by billing_start_date, billing_end_date
                                       rows between unbounded preceding and 1 preceding) as prev_max
    from p
),
flagged as (
    select *, sum(case when prev_max is null or s > prev_max + 1 then 1 else 0 end)
                  over (partition by subscription_id order by s, e rows between unbounded preceding and current row) as grp
    from ordered
),
spans as (
    select subscription_id, min(s) as span_start, max(e) as span_end, count(*) as invoices
    from flagged group by subscription_id, grp
)
select subscription_id, gap_start, gap_end, (gap_end - gap_start + 1)::integer as gap_days from (
    select subscription_id, (span_end + 1) as gap_start,
           (lead(span_start) over (partition by subscription_id order by span_start) - 1) as gap_end
    from spans
) where gap_end is not null
