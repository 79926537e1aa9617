SELECT
    referral_source,
    count(*) AS trial_accounts,
    count(converted_on) AS converted_accounts,
    converted_accounts / trial_accounts AS conversion_rate,
    avg(converted_on - trial_start) AS avg_days_to_convert
FROM $trial_outcomes
GROUP BY 1
