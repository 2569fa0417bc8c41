"""Small edge-case tables with ties, nulls, duplicates, malformed records and skewed keys.

One identity and one address are hot keys. All data is synthetic, including the corrupt documents.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import quoteattr

from tests.support import at
from wardlight import schemas

HOT_IDENTITY = "ExampLeNode111111111111111111111111111111111"
IDENTITIES = [HOT_IDENTITY] * 6 + [
    "a",
    "A",
    "a ",
    "b",
    "c",
    "d",
    "e",
    "é",
    "Ｚ",
    "🦉",
    "z",
]
ADDRESSES = ["203.0.113.7"] * 3 + [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.1",
    "2001:db8::1",
    "1.2.3",
    "",
]
STAKES = [None, 0, 10**13 - 1, *[10**13, 10**13, 2**53 + 1, 2**63 - 1] * 3]
VERSIONS = [None, "", "unknown", "1.0", "1.0", "1.0", "1.1"]
NAMES = [
    None,
    "",
    " ",
    "Stake",
    "STAKE\xa0",
    "stakes",
    "Stoke",
    "st\nk",
    "🦉stake",
    "staké",
    "take",
]
TEXTS = [None, "", " ", "\xa0\t", "one", " One ", "two\nlines"]
OUTPUTS = [
    None,
    "",
    "ok",
    "  \n\t vuln here \n\xa0 ",
    "backdoor!!",
    "VULNERABLE: CVE-2099-3566, critical risk",
    "State: LIKELY VULNERABLE, moderate impact",
    "Possible buffer overflow weakness found",
    "ERROR: Script execution failed",
    "Insecure direct object use, exploit available",
    "CVE-2098-1 and CVE-2098-1 again, cve-2097-2, CVE-97-3: range attack",
    "Request timeout while checking for injection",
    "No route to host during the attack probe",
    'High risk: <disclosure> of "files" & more',
    "deprecated protocol with weakness in handshake",
    "deprecated suite open to attack",
    "é" * 50,
    "🦉" * 51,
]
SCRIPT_IDS = [
    None,
    "http-vuln-a",
    "http-vuln-a",
    "smb-VULN-b",
    "ssl-vuln-c",
    "TLS-check",
    "banner",
]
NUMBERS = [
    None,
    0,
    "0",
    7,
    "7",
    -1,
    7.0,
    7.5,
    "-",
    "5%",
    "",
    "NaN",
    True,
    2**53 + 1,
    2**63,
    [1],
]
MISSING = object()


class RandomRowFactory(random.Random):
    """Generate random rows from small value pools so that collisions are frequent."""

    def fields(self, **pools: list) -> dict:
        sampled = {name: self.choice(pool) for name, pool in pools.items()}
        return {name: value for name, value in sampled.items() if value is not MISSING}

    def some(self, make_item, max_count: int) -> list:
        return [make_item() for _ in range(self.randint(0, max_count))]

    def time(self, first_day: int, last_day: int) -> datetime:
        hours = self.choice([0, 0, 6, 12, 18])
        jitter_micros = self.choice([0, 0, 0, 1, -1, 30_000_000])
        return at(self.randint(first_day, last_day), hours, microseconds=jitter_micros)

    def host(self) -> dict:
        identity = self.choice(IDENTITIES)
        default_address = ADDRESSES[IDENTITIES.index(identity) % len(ADDRESSES)]
        address = default_address if self.random() < 0.8 else self.choice(ADDRESSES)
        return {"ip_address": address, "identity_key": identity}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def damaged(self, text: str) -> str | None:
        malformed = [
            None,
            "",
            " ",
            text[: len(text) // 2],
            f"{text}\nError: lost",
            f"Note: {text}",
        ]
        return self.choice([*malformed, text + text]) if self.random() < 0.2 else text

    def gossip_document(self) -> object:
        def make_entry() -> dict:
            return self.fields(
                identityPubkey=[*IDENTITIES, MISSING, None, "", 7, "k" * 45],
                ipAddress=[*ADDRESSES * 2, MISSING, None, 7, "9" * 51],
                version=[*VERSIONS, MISSING],
                gossipPort=NUMBERS,
                tpuPort=[8003, MISSING],
                tpuQuicPort=["8009", 2**31],
            )

        return self.choice(
            [make_entry(), *[self.with_strays(self.some(make_entry, 6))] * 4]
        )

    def validators_document(self) -> object:
        def make_entry() -> dict:
            return self.fields(
                identityPubkey=[*IDENTITIES, *[MISSING, None, "", 7] * 2],
                identity_key=[MISSING, "b", None],
                voteAccountPubkey=[MISSING, None, "", "v1"],
                vote_account=[MISSING, "v2"],
                commission=NUMBERS,
                version=[*VERSIONS, MISSING],
                delinquent=[True, False, None, MISSING],
                is_delinquent=[True, MISSING],
                skipRate=[*NUMBERS, MISSING, "0.25", 1e-7],
                skip_rate=[MISSING, 1.5],
                activatedStake=[*NUMBERS, *STAKES, MISSING],
                activated_stake=[MISSING, 5],
                credits=NUMBERS,
                last_vote=NUMBERS,
                rootSlot=NUMBERS,
                epochCredits=[0, MISSING],
            )

        totals = self.fields(
            currentValidators=[1, "2", MISSING], currentActiveStake=[5, 2**64, "-"]
        )
        return self.fields(
            validators=[
                *[self.with_strays(self.some(make_entry, 6))] * 6,
                [],
                None,
                {},
                MISSING,
            ],
            totalActiveStake=[0, 0, "5", 2**64, "n/a", MISSING],
            totalDelinquentStake=[0, 0, None],
            averageSkipRate=[0.5, "-", MISSING],
            stakeByVersion=[
                {"1.0": totals, "unknown": totals, "9": None},
                {},
                [],
                MISSING,
            ],
        )

    def metadata_document(self) -> object:
        def make_entry() -> dict:
            texts = [*TEXTS, MISSING]
            info = self.fields(
                name=texts, website=texts, iconUrl=texts, extra=[*texts, 5, ["x"]]
            )
            return self.fields(
                identityPubkey=[*IDENTITIES, MISSING, None, "", 7],
                infoPubkey=["i1", "i2", None, MISSING],
                info=[*[info] * 6, None, "text", MISSING],
            )

        return self.choice(
            [make_entry(), *[self.with_strays(self.some(make_entry, 8))] * 4]
        )

    def with_strays(self, entries: list) -> list:
        mixed = entries + self.choice([[], [], [None], [3, "{}", []]])
        return self.sample(mixed, len(mixed))

    def feed_file(self, file_id: int) -> dict:
        feed = self.choice(
            [*["gossip", "validators", "metadata"] * 6, "Gossip", "a/b=c", ""]
        )
        make_document = getattr(self, f"{feed}_document", self.gossip_document)
        document = self.choice(
            [make_document()] * 12 + [None, "down for repairs", [], {"é": 123}]
        )
        return {
            "file_id": file_id,
            "collector_id": self.randint(1, 6),
            "feed": feed,
            "fetched_at": self.time(21, 22),
            "body": self.damaged(
                json.dumps(document, ensure_ascii=self.random() < 0.5)
            ),
        }

    def element(self, tag: str, children: str = "", **pools: list) -> str:
        sampled = self.fields(**pools).items()
        attributes = "".join(
            f" {k}={quoteattr(v)}" for k, v in sampled if v is not None
        )
        return (
            f"<{tag}{attributes}>{children}</{tag}>"
            if children
            else f"<{tag}{attributes}/>"
        )

    def scan_xml(self, address: str) -> str | None:
        def make_scripts() -> str:
            detail = self.choice(["", '<table key="t"><elem>2</elem></table>'])
            return "".join(
                self.some(
                    lambda: self.element(
                        "script", detail, id=SCRIPT_IDS, output=OUTPUTS
                    ),
                    3,
                )
            )

        def make_port() -> str:
            state = self.element(
                "state", state=[*["open"] * 4, "open|filtered", "OPEN", None]
            )
            service = self.choice(["", self.element("service", name=["ssh", "", None])])
            port_ids = ["22", "22", "80", "0", "n/a", "", None]
            content = state + service + make_scripts()
            return self.element(
                "port", content, portid=port_ids, protocol=["tcp", "udp", "", None]
            )

        def make_host() -> str:
            addresses = "".join(
                self.element(
                    "address",
                    addr=[*[address] * 4, "10.9.9.9"],
                    addrtype=["ipv4", kind],
                )
                for kind in ("mac", "ipv4")
            )
            parts = [
                self.element("ports", "\n".join(self.some(make_port, 3))),
                self.element("hostscript", make_scripts()),
            ]
            return self.element("host", addresses + "".join(self.sample(parts, 2)))

        prolog = self.choice(
            ["", '<?xml version="1.0"?>\n<!DOCTYPE nmaprun>\n<!-- <made up> -->']
        )
        hosts = "".join(make_host() for _ in range(self.choice([0, 1, 1, 1, 2])))
        body = self.element(
            "nmaprun", self.element("prescript", make_scripts()) + hosts
        )
        return self.damaged(prolog + body + self.choice(["", "\n<!-- end -->\n"]))

    def scan_json(self, address: str) -> str | None:
        def make_port() -> dict:
            return self.fields(
                portid=[22, "80", "n/a", MISSING],
                protocol=["udp", MISSING],
                state=["open", "open", "closed", None],
                service=[{"name": "http"}, {}, MISSING],
            )

        hosts = {
            self.choice([address, address, "10.9.9.9"]): {
                "ports": self.some(make_port, 3)
            }
        }
        return self.damaged(json.dumps({"runtime": "fast", **hosts}))

    def report(self, report_id: int) -> dict:
        """Return a row with the columns of both port and vulnerability reports."""
        host = self.host()
        return host | self.fields(
            report_id=[report_id],
            run_id=[1, 1, 1, 2, 3, 4, 10 + report_id],
            session_id=["s1", "s1", "s2", "S2"],
            scan_type=["quick", "Quick", "default", "comprehensive", ""],
            scanned_at=[self.time(21, 23)],
            scan_seconds=[None, float("nan"), 0.0, -1.0, 12.5, 40.0, 300.0],
            success=[True, True, False],
            xml_data=[self.scan_xml(host["ip_address"])] * 3 + [None],
            json_data=[self.scan_json(host["ip_address"])],
            error_text=[None, "timed out"],
        )

    def finding(self) -> dict:
        return self.fields(
            vulnerability_id=["CVE-2099-3566", "http-vuln-a", "HTTP-vuln-a", ""],
            severity=["high", "medium", "low", "info", "High", ""],
            title=["a title", "", "🦉" * 500],
            description=TEXTS,
            solution=TEXTS,
            reference_urls=[None, [], ["u2", None, "u1"]],
            affected_service=[None, "host", "host", "ssh"],
            affected_port=[None, None, 0, 22, 80],
            script_output=[None, "", "made-up output"],
            confidence_level=[None, "low"],
            verified=[None, True, False],
        )

    def scan_result(self, result_id: int) -> dict:
        def make_finding() -> dict | None:
            valid = self.finding() | self.fields(
                cvss_score=[None, 0.05, 2.25, 8.35, -99.94]
            )
            invalid_fields = [
                {"title": None},
                {"severity": "s" * 21},
                {"cvss_score": float("nan")},
            ]
            invalid = [
                None,
                *[valid | f for f in [*invalid_fields, {"cvss_score": -99.95}]],
            ]
            return self.choice(invalid) if self.random() < 0.06 else valid

        return self.host() | self.fields(
            result_id=[result_id],
            batch_id=list(range(25)),
            saved_at=[self.time(20, 22)],
            scan_session_id=["s1", "s9"],
            scan_type=["quick"] * 30 + ["t" * 51],
            vulnerabilities=[None, *[self.some(make_finding, 3)] * 5],
        )

    def session_event(self, event_id: int) -> dict:
        counts = [None, None, 0, 3, 2**31 - 1]
        return self.fields(
            event_id=[event_id],
            session_id=["s1"] * 8 + [f"s{number}" for number in range(2, 20)],
            event_time=[self.time(20, 20)],
            kind=["create", "update", "update", "update", "Update"],
            scan_type=[None, "quick", 'a "quoted" é'],
            total_ips=counts,
            max_threads=[None, 10, 10],
            completed_ips=counts,
            failed_ips=counts,
            total_vulnerabilities=counts,
            status=[
                None,
                None,
                "running",
                "completed",
                "failed",
                "cancelled",
                "Failed",
                "",
            ],
        )

    def snapshots(self, count: int, make_fields) -> list[dict]:
        """Generate snapshots deduplicated by identity and timestamp, leaving a one-day gap."""
        rows = [
            self.host() | {"ts": self.time(12, 21)} | make_fields()
            for _ in range(count)
        ]
        unique = {
            (row["identity_key"], row["ts"]): row for row in rows if row["ts"].day != 17
        }
        return [
            row | {"identity_pubkey": row["identity_key"]} for row in unique.values()
        ]

    def scans(self, count: int, make_fields) -> list[dict]:
        scan_keys = [self.host() | {"ts": self.time(13, 21)} for _ in range(count)]
        return [
            key | make_fields() for key in scan_keys for _ in range(self.randint(1, 6))
        ]

    def state(self) -> dict:
        return self.fields(
            vote_account=[None, "", "v1", "v1", "V1", f"v{self.randint(2, 200)}"],
            commission=[None, 0, 100],
            version=VERSIONS,
            is_delinquent=[None, False, True],
            skip_rate=[None, float("nan"), 0.0, 12.5, 100.0],
            activated_stake=STAKES,
            last_vote=[None, -(2**63), 5, 2**63 - 1],
            root_slot=[None, 3],
        )

    def info(self) -> dict:
        contacts = [None, "", "\xa0", *[None] * 40, "Team", " team "]
        return self.fields(
            info_pubkey=TEXTS,
            name=NAMES,
            details=TEXTS,
            website=TEXTS,
            keybase_username=contacts,
        )

    def score(self) -> dict:
        int_cols = [
            col
            for col, dtype in schemas.SECURITY_SCORES.columns.items()
            if dtype == "int"
        ]
        return self.fields(**dict.fromkeys(int_cols, [0, 5, 100]))


def generate_edge_case_tables(
    seed: int = 0,
) -> list[tuple[schemas.TableSpec, list[dict]]]:
    factory = RandomRowFactory(seed)

    def make_rows_with_duplicates(make_row, count: int) -> list[dict]:
        return factory.with_repeats([make_row(row_id) for row_id in range(-2, count)])

    def make_port() -> dict:
        return factory.fields(
            port=[0, 22, 80, 443], protocol=["tcp", "udp"], service=[None, "a", "B"]
        )

    def make_stored_finding() -> dict:
        return factory.finding() | factory.fields(
            cvss_score=[None, Decimal("9.8")],
            scan_session_id=["s1", "s2", "x"],
            scan_type=["quick"],
        )

    findings = factory.with_repeats(factory.scans(70, make_stored_finding))
    peers = factory.snapshots(300, lambda: factory.fields(gossip_port=[None, 8001]))
    stale_peer = {
        "identity_key": "loner",
        "ip_address": "10.7.7.7",
        "ts": at(1) - timedelta(days=90),
    }
    return [
        (schemas.FEED_FILES, make_rows_with_duplicates(factory.feed_file, 150)),
        (schemas.PORT_REPORTS, make_rows_with_duplicates(factory.report, 150)),
        (schemas.VULN_REPORTS, make_rows_with_duplicates(factory.report, 100)),
        (schemas.SCAN_RESULTS, make_rows_with_duplicates(factory.scan_result, 90)),
        (schemas.SESSION_EVENTS, make_rows_with_duplicates(factory.session_event, 150)),
        (schemas.GOSSIP_PEERS, [*peers, stale_peer]),
        (schemas.VALIDATORS_STATE, factory.snapshots(300, factory.state)),
        (schemas.VALIDATOR_INFO, factory.snapshots(80, factory.info)),
        (schemas.OPEN_PORTS, factory.with_repeats(factory.scans(90, make_port))),
        (
            schemas.FINDINGS,
            [row | {"id": row_id} for row_id, row in enumerate(findings)],
        ),
        (
            schemas.SECURITY_SCORES,
            factory.with_repeats(factory.scans(80, factory.score)),
        ),
    ]
