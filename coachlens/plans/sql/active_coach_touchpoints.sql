SELECT t.* FROM touchpoints t
WHERE t.coach IN (SELECT export_name FROM coaches WHERE active)
