SELECT DISTINCT * FROM card_transactions
