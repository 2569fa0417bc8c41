-- The history of one validator, numbered from its newest row.
SELECT *, (row_number() OVER (ORDER BY ts DESC))::INT AS recency
FROM validator_info
WHERE identity_pubkey = 'ExampLeNode111111111111111111111111111111111'
