-- Each host's newest stored score, the lowest on ties.
SELECT * FROM security_scores
QUALIFY 1 = row_number() OVER (
    PARTITION BY ip_address, identity_key
    ORDER BY ts DESC, security_score, open_ports_count, vulnerabilities_count,
        open_ports_penalty, vulnerabilities_penalty, base_score
)
