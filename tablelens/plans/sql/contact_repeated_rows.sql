SELECT *, count(*)::BIGINT AS n_copies
FROM bank_contacts
GROUP BY ALL
HAVING count(*) >= 2
