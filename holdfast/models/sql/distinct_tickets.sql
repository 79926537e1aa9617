SELECT DISTINCT * FROM support_tickets
