-- Merging batch by batch must give what one computation over all gifts gives.
FROM $giving_metrics
