SELECT activity_date, dau, wau, dau / wau AS stickiness FROM $rolling_active_accounts
