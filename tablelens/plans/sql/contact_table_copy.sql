SELECT * FROM bank_contacts
