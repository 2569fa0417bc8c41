"""Host security scoring: a base score minus a penalty for each open port and finding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

# Score of a host with no open ports or findings, and the penalties per open port and per finding.
BASE_SCORE = 100
PORT_PENALTY = 5
FINDING_PENALTY = 15


def penalty(open_ports: Column, findings: Column) -> Column:
    """Return a host's total penalty, with no upper bound."""
    return open_ports * PORT_PENALTY + findings * FINDING_PENALTY


def security_score(
    open_ports: Column, findings: Column, base_score: int = BASE_SCORE
) -> Column:
    """Return the base score minus the penalty, floored at 0."""
    total_penalty = penalty(open_ports.cast("bigint"), findings.cast("bigint"))
    return greatest(base_score - total_penalty, lit(0)).cast("int")
