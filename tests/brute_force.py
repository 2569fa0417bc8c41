"""Brute-force reference implementations of queries that SQL cannot express, one method each."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import product
from operator import itemgetter
from xml.etree import ElementTree

from tests.support import at, run_sql, read_table_rows
from wardlight import schemas
from wardlight.functions import script_rules as rules
from wardlight.schemas import HOST

get_host_key = itemgetter(*HOST)
scan_sort_key = itemgetter("scanned_at", "report_id")


def pick(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def group_rows(rows: Iterable[dict], key) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def host_day(row: dict) -> tuple:
    return (*get_host_key(row), row["ts"].date())


def try_parse(parse, text):
    try:
        return parse(text)
    except (ValueError, TypeError, ElementTree.ParseError):
        return None


def get_child_attribute(
    element: ElementTree.Element, path: str, name: str, default=None
):
    return next((child.get(name, default) for child in element.iterfind(path)), default)


def contains_any_phrase(text: str, *phrases: str) -> bool:
    return any(phrase in text.lower() for phrase in phrases)


def parse_open_ports(report: dict) -> list[dict] | None:
    """Return a report's open ports, or None if the scan failed or cannot be parsed."""
    if not report["success"]:
        return None
    if report["xml_data"]:
        if (root := try_parse(ElementTree.fromstring, report["xml_data"])) is None:
            return None
        entries = [
            {
                "portid": None,
                **port.attrib,
                "name": get_child_attribute(port, "service", "name"),
            }
            for port in root.iterfind("host/ports/port")
            if get_child_attribute(port, "state", "state") == "open"
        ]
    else:
        if (root := try_parse(json.loads, report["json_data"])) is None:
            return None
        ports = root.get(report["ip_address"], {}).get("ports", [])
        entries = [
            port | port.get("service", {}) for port in ports if port["state"] == "open"
        ]
    return [
        {
            "port": port_number,
            "protocol": entry.get("protocol", "tcp"),
            "service": "unknown" if entry.get("name") is None else entry["name"],
        }
        for entry in entries
        if (port_number := try_parse(int, entry.get("portid", 0))) is not None
    ]


def iter_host_scripts(root: ElementTree.Element, ip_address: str) -> Iterator[tuple]:
    for host in root.iterfind("host"):
        if get_child_attribute(host, "address[@addrtype='ipv4']", "addr") != ip_address:
            continue
        for parent in host.findall("ports/port") + host.findall("hostscript"):
            context = ("host", None, None, "host")
            if parent.tag == "port":
                service = get_child_attribute(parent, "service", "name", "unknown")
                port_number = try_parse(int, parent.get("portid"))
                context = ("port", port_number, parent.get("protocol"), service)
            for script in parent.iterfind("script"):
                yield (*context, script.get("id", ""), script.get("output", ""))


def evaluate_script_rules(script_id: str, output: str) -> dict:
    """Apply all validation and classification rules to one script result."""
    length = len(output.strip())
    verdicts = {
        "too_short": length < 10,
        "negative": contains_any_phrase(output, *rules.NEGATIVE_PHRASES),
        "positive": contains_any_phrase(output, *rules.POSITIVE_PHRASES),
        "long": length > 50,
        "unclear": True,
    }
    verdict = next(filter(verdicts.get, verdicts))
    category = (
        "probe"
        if contains_any_phrase(script_id, "vuln")
        else "tls" if contains_any_phrase(script_id, "ssl", "tls") else "other"
    )
    severity_rules = {
        "probe": rules.VULNERABILITY_SEVERITY_RULES,
        "tls": rules.TLS_SEVERITY_RULES,
    }
    severities = [
        level
        for level, phrases in severity_rules.get(category, ())
        if contains_any_phrase(output, *phrases)
    ]
    cve_ids = re.findall("CVE-[0-9]{4}-[0-9]+", output) if category == "probe" else []
    return {
        "is_candidate": category == "probe" and output != "",
        "is_error": length < 10
        or contains_any_phrase(output, *rules.ERROR_PHRASES, *rules.ALL_CLEAR_PHRASES),
        "verdict": verdict,
        "is_valid": verdict in ("positive", "long"),
        "vulnerability_id": [*cve_ids, script_id][0],
        "title": (
            rules.TLS_TITLE_PREFIX if category == "tls" else rules.DEFAULT_TITLE_PREFIX
        )
        + script_id,
        "severity": [*severities, "info"][0],
        "reference_urls": [rules.CVE_URL_PREFIX + cve_id for cve_id in cve_ids],
    }


SCRIPT_DETAIL_COLUMNS = (
    "level",
    "port",
    "protocol",
    "service",
    "script_id",
    "script_output",
)
SCRIPT_KEY_COLUMNS = ("report_id", "script_no")
CLASSIFICATION_COLUMNS = ("vulnerability_id", "title", "severity", "reference_urls")


class BruteForce:
    def __init__(self, data_dir: str):
        self.folder = data_dir

    def _table(self, spec: schemas.TableSpec) -> list[dict]:
        return read_table_rows(self.folder, spec)

    def _reports(self, spec: schemas.TableSpec) -> list[dict]:
        return list({row["report_id"]: row for row in self._table(spec)}.values())

    @cached_property
    def _targets(self) -> dict[tuple, dict]:
        return {
            get_host_key(row): row
            for row in run_sql("scan_targets", self.folder).to_pylist()
        }

    @cached_property
    def _port_scans(self) -> list[dict]:
        parsed = [
            (row, parse_open_ports(row)) for row in self._reports(schemas.PORT_REPORTS)
        ]
        return [
            row | {"usable": ports is not None, "ports": ports or []}
            for row, ports in parsed
        ]

    @cached_property
    def _vuln_scans(self) -> list[dict]:
        scans = []
        for report in self._reports(schemas.VULN_REPORTS):
            root = try_parse(ElementTree.fromstring, report["xml_data"])
            raw_scripts = (
                [] if root is None else iter_host_scripts(root, report["ip_address"])
            )
            scripts = [
                report
                | {"script_no": script_no}
                | dict(zip(SCRIPT_DETAIL_COLUMNS, values))
                | evaluate_script_rules(*values[-2:])
                for script_no, values in enumerate(raw_scripts, 1)
            ]
            findings = [
                row | {"affected_port": row["port"], "affected_service": row["service"]}
                for row in scripts
                if row["is_candidate"] and row["is_valid"] and not row["is_error"]
            ]
            parsed = {"usable": root is not None, "scripts": scripts, "found": findings}
            scans.append(report | parsed)
        return scans

    def _all(self, field: str) -> list[dict]:
        return [row for scan in self._vuln_scans for row in scan[field]]

    @staticmethod
    def _port_rows(scan: dict, ts) -> list[dict]:
        columns = schemas.OPEN_PORTS.columns
        return [pick(scan | port | {"ts": ts}, *columns) for port in scan["ports"]]

    def open_port_extract(self):
        for scan in self._port_scans:
            source = "xml" if scan["xml_data"] else "json"
            for entry_no, port in enumerate(scan["ports"], 1):
                row = scan | {"entry_no": entry_no, "source": source}
                yield pick(row, "report_id", "entry_no", *HOST, "source") | port

    def port_report_results(self):
        for scan in self._port_scans:
            yield pick(scan, "report_id", *HOST) | {
                "scan_success": scan["success"],
                "error_text": None if scan["success"] else scan["error_text"],
                "open_ports": scan["ports"],
                "ports_found": len(scan["ports"]),
            }

    def port_run_summary(self):
        sorted_scans = sorted(self._port_scans, key=scan_sort_key)
        for run_id, scans in group_rows(sorted_scans, itemgetter("run_id")).items():
            failures = [scan["ip_address"] for scan in scans if not scan["success"]]
            succeeded = len(scans) - len(failures)
            seconds = (scans[-1]["scanned_at"] - scans[0]["scanned_at"]).total_seconds()
            yield {
                "run_id": run_id,
                "succeeded": succeeded,
                "failed": len(failures),
                "success_rate": 100 * succeeded / len(scans),
                "ports_found": sum(len(scan["ports"]) for scan in scans),
                "total_seconds": seconds,
                "seconds_per_success": seconds / succeeded if succeeded else None,
                "first_failures": failures[:10],
            }

    def stream_port_ingest(self):
        rows_by_host_day = {}
        for scan in sorted(self._port_scans, key=scan_sort_key):
            if rows := self._port_rows(scan, scan["scanned_at"]):
                rows_by_host_day[host_day(rows[0])] = rows
        return [row for rows in rows_by_host_day.values() for row in rows]

    def port_report_ingest(self):
        new_rows = [
            row
            for row in self.stream_port_ingest()
            if get_host_key(row) in self._targets
        ]
        replaced_keys = set(map(host_day, new_rows))
        return [
            r
            for r in self._table(schemas.OPEN_PORTS)
            if host_day(r) not in replaced_keys
        ] + new_rows

    def port_batch_replace_day(self):
        table = self._table(schemas.OPEN_PORTS)
        runs = group_rows(self._port_scans, itemgetter("run_id"))
        end_times = [
            (max(scan["scanned_at"] for scan in scans), run_id)
            for run_id, scans in runs.items()
        ]
        for ts, run_id in sorted(end_times):
            if new_rows := [
                row for scan in runs[run_id] for row in self._port_rows(scan, ts)
            ]:
                replaced_keys = {
                    host_day(scan | {"ts": ts})
                    for scan in runs[run_id]
                    if scan["success"]
                }
                table = [
                    row for row in table if host_day(row) not in replaced_keys
                ] + new_rows
        return table

    def stale_port_penalties(self):
        sorted_scans = sorted(self._port_scans, key=scan_sort_key)
        latest_scans = {
            get_host_key(scan): scan for scan in sorted_scans if scan["usable"]
        }
        stored_ports = group_rows(
            run_sql("latest_open_ports", self.folder).to_pylist(), get_host_key
        )
        for host in latest_scans.keys() & stored_ports.keys():
            scan, stored_at = latest_scans[host], stored_ports[host][0]["ts"]
            if not scan["ports"] and stored_at < scan["scanned_at"]:
                stale_count = len(
                    {(row["port"], row["protocol"]) for row in stored_ports[host]}
                )
                yield pick(scan, *HOST, "report_id") | {
                    "clean_at": scan["scanned_at"],
                    "stored_at": stored_at,
                    "stale_ports": stale_count,
                    "stale_penalty": 5 * stale_count,
                }

    def scan_coverage_gaps(self):
        port_times, vuln_times = (
            {
                get_host_key(s): s["scanned_at"]
                for s in sorted(scans, key=scan_sort_key)
                if s[valid_field]
            }
            for scans, valid_field in [
                (self._port_scans, "success"),
                (self._vuln_scans, "usable"),
            ]
        )
        for host, target in self._targets.items():
            last_scanned = {
                "ports": port_times.get(host),
                "vulnerabilities": vuln_times.get(host),
            }
            if overdue := [
                kind for kind, ts in last_scanned.items() if not ts or ts < at(23)
            ]:
                yield target | {
                    "last_port_scan": last_scanned["ports"],
                    "last_vuln_scan": last_scanned["vulnerabilities"],
                    "gap": "both" if len(overdue) == 2 else overdue[0],
                }

    def vuln_script_extract(self):
        return [
            pick(row, *SCRIPT_KEY_COLUMNS, *SCRIPT_DETAIL_COLUMNS, "is_candidate")
            for row in self._all("scripts")
        ]

    def script_output_validity(self):
        return [
            pick(row, *SCRIPT_KEY_COLUMNS, "verdict", "is_valid")
            for row in self._all("scripts")
        ]

    def script_classification(self):
        return [
            pick(row, *SCRIPT_KEY_COLUMNS, *CLASSIFICATION_COLUMNS)
            for row in self._all("scripts")
            if row["is_valid"]
        ]

    def script_error_counts(self):
        for scan in self._vuln_scans:
            error_flags = [
                row["is_error"] for row in scan["scripts"] if row["is_candidate"]
            ]
            yield pick(scan, "report_id", *HOST) | {
                "candidates": len(error_flags),
                "filtered": error_flags.count(True),
                "passed": error_flags.count(False),
            }

    def vuln_findings(self):
        context_columns = (
            "affected_port",
            "affected_service",
            "protocol",
            "script_output",
        )
        return [
            pick(
                row,
                *SCRIPT_KEY_COLUMNS,
                *HOST,
                *CLASSIFICATION_COLUMNS,
                *context_columns,
            )
            for row in self._all("found")
        ]

    def vuln_report_ingest(self):
        constants = dict(
            cvss_score=None, solution="", confidence_level="medium", verified=False
        )
        column_map = dict(
            description="script_output", scan_session_id="session_id", ts="scanned_at"
        )
        new_rows = [
            row
            | constants
            | {column: row[source] for column, source in column_map.items()}
            for row in self._all("found")
            if get_host_key(row) in self._targets
        ]
        _, *columns = schemas.FINDINGS.columns
        return [pick(row, *columns) for row in self._table(schemas.FINDINGS) + new_rows]

    def vuln_session_lifecycle(self):
        by_session = group_rows(self._vuln_scans, itemgetter("session_id"))
        cutoffs = {
            "started": at(1, -9999),
            "interrupted": at(22, 5),
            "resumed": at(31, 9999),
        }
        for summary, (phase, cutoff) in product(
            self.vuln_session_summary(), cutoffs.items()
        ):
            processed = [
                scan
                for scan in by_session[summary["session_id"]]
                if scan["scanned_at"] < cutoff
            ]
            finding_count = sum(len(scan["found"]) for scan in processed)
            row = pick(summary, "session_id") | {"phase": phase} | summary
            if len(processed) < summary["total_ips"]:
                incomplete_state = (
                    ("running", None) if phase == "started" else ("failed", at(24))
                )
                row["status"], row["end_time"] = incomplete_state
            yield row | {
                "completed_ips": sum(scan["usable"] for scan in processed),
                "failed_ips": sum(not scan["usable"] for scan in processed),
                "total_vulnerabilities": finding_count,
                "stored_findings": finding_count,
            }

    def vuln_session_summary(self):
        for session_id, scans in group_rows(
            self._vuln_scans, itemgetter("session_id")
        ).items():
            usable_flags = [scan["usable"] for scan in scans]
            yield {
                "session_id": session_id,
                "scan_type": min(scans, key=itemgetter("report_id"))["scan_type"],
                "start_time": min(scan["scanned_at"] for scan in scans),
                "end_time": max(scan["scanned_at"] for scan in scans),
                "total_ips": len(scans),
                "completed_ips": usable_flags.count(True),
                "failed_ips": usable_flags.count(False),
                "total_vulnerabilities": sum(len(scan["found"]) for scan in scans),
                "status": "completed",
            }

    def vuln_ingest_resume(self):
        for scan in self._vuln_scans:
            if severities := [row["severity"] for row in scan["found"]]:
                counts = {
                    "findings": len(severities),
                    "high_findings": severities.count("high"),
                }
                yield pick(scan, "report_id", "session_id", *HOST) | counts

    def stream_new_finding_alerts(self):
        dedup_key = itemgetter(*HOST, "vulnerability_id")
        seen_keys = set(map(dedup_key, self._table(schemas.FINDINGS)))
        for row in sorted(self._all("found"), key=scan_sort_key):
            if row["severity"] == "high" and dedup_key(row) not in seen_keys:
                seen_keys.add(dedup_key(row))
                alert = row | {"first_seen": row["scanned_at"]}
                yield pick(alert, *HOST, "vulnerability_id", "first_seen", "report_id")

    def _neighbours(self, with_contacts: bool) -> dict[str, set[str]]:
        nodes_by_key = defaultdict(set)
        neighbours = defaultdict(set)
        for row in self._table(schemas.GOSSIP_PEERS):
            nodes_by_key["address", row["ip_address"]].add(row["identity_key"])
        for row in self._table(schemas.VALIDATOR_INFO) if with_contacts else []:
            node = row["identity_pubkey"]
            contact = (row["keybase_username"] or "").lower().strip()
            nodes_by_key[("contact", contact) if contact else ("alone", node)].add(node)
        for members in nodes_by_key.values():
            for node in members:
                neighbours[node] |= members
        return neighbours

    @staticmethod
    def _distances(neighbours: dict[str, set[str]], start: str) -> dict[str, int]:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for neighbour in neighbours.get(node, set()) - distances.keys():
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
        return distances

    def operator_clusters(self):
        neighbours = self._neighbours(with_contacts=True)
        for node in neighbours:
            cluster = self._distances(neighbours, node)
            yield {
                "identity_key": node,
                "cluster_key": min(cluster),
                "cluster_size": len(cluster),
            }

    def exposure_hops(self):
        neighbours = self._neighbours(with_contacts=False)
        source_distances = defaultdict(list)
        by_identity = group_rows(
            self._table(schemas.FINDINGS), itemgetter("identity_key")
        )
        for source, rows in by_identity.items():
            latest_ts = max(row["ts"] for row in rows)
            if any(
                row["ts"] == latest_ts and row["severity"] == "high" for row in rows
            ):
                for node, hops in self._distances(neighbours, source).items():
                    source_distances[node].append((hops, source))
        for node, candidates in source_distances.items():
            yield dict(
                zip(
                    ("identity_key", "hops", "nearest_source"), (node, *min(candidates))
                )
            )

    def frequent_port_sets(self):
        ports_by_host = group_rows(
            run_sql("latest_open_ports", self.folder).to_pylist(), get_host_key
        )
        baskets = [{row["port"] for row in rows} for rows in ports_by_host.values()]
        frequent_itemsets = [()]
        for ports in frequent_itemsets:
            matching_baskets = [
                basket for basket in baskets if basket.issuperset(ports)
            ]
            candidate_counts = Counter(
                p
                for basket in matching_baskets
                for p in basket
                if not ports or p > ports[-1]
            )
            for port, host_count in candidate_counts.items():
                if host_count >= 5 and 20 * host_count >= len(baskets):
                    frequent_itemsets.append((*ports, port))
                    yield {
                        "ports": ",".join(map(str, frequent_itemsets[-1])),
                        "set_size": len(ports) + 1,
                        "hosts": host_count,
                        "support": host_count / len(baskets),
                    }
