SELECT 'stg_opportunities' AS model, rule, row_count, failures
FROM (
    SELECT count(*) AS row_count,
           count(*) FILTER (iswon AND amount IS NULL) AS gift_without_amount,
           count(*) FILTER (iswon AND closedate IS NULL) AS gift_without_date,
           count(*) FILTER (iswon AND year(closedate) NOT BETWEEN 1950 AND 2024) AS gift_date_implausible,
           count(*) FILTER (iswon <> (stagename IN ('Closed Won', 'Posted'))) AS stage_contradicts_won
    FROM crm_opportunity
) UNPIVOT (failures FOR rule IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'stg_campaigns', rule, row_count, failures
FROM (
    SELECT count(*) AS row_count,
           count(*) FILTER (actualcost < 0) AS negative_cost,
           count(*) FILTER (enddate < startdate) AS ends_before_start
    FROM crm_campaign
) UNPIVOT (failures FOR rule IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'stg_campaign_members', rule, row_count, failures
FROM (
    SELECT count(*) AS row_count,
           count(*) FILTER (hasresponded = (firstrespondeddate IS NULL)) AS date_contradicts_response,
           count(*) FILTER (firstrespondeddate < createddate::DATE) AS responded_before_added
    FROM crm_campaign_member
) UNPIVOT (failures FOR rule IN (COLUMNS(* EXCLUDE row_count)))
