SELECT
    industry, plan_tier,
    count(DISTINCT a.account_id) AS account_count,
    account_count / sum(account_count) OVER () AS account_share,
    count(DISTINCT ticket_id) AS pressing_tickets,
    pressing_tickets / nullif(sum(pressing_tickets) OVER (), 0) AS ticket_share,
    ticket_share / account_share AS load_index
FROM accounts a
LEFT JOIN support_tickets t ON t.account_id = a.account_id AND priority IN ('high', 'urgent')
GROUP BY 1, 2
