SELECT
    preceding_upgrade_flag, preceding_downgrade_flag,
    count(*) AS cancellations,
    count(*) / sum(count(*)) OVER () AS share,
    avg(refund_amount_usd) AS avg_refund_usd
FROM $cancellations
GROUP BY 1, 2
