-- Earliest start and latest billed-until date of subscriptions.
select min(start_date) as earliest_start, max(billed_until_date) as latest_end from subscriptions
