"""Plain one-row-at-a-time versions of the jobs that have no SQL, to compare the distributed ones with.

Each function has its job's name, takes the folder of input tables and gives the expected rows.
"""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from html.parser import HTMLParser
from itertools import pairwise

from rollbook.plans.catalog import get_expected_sql
from rollbook.plans.metrics.monitoring import metric_threshold_incidents
from tests.support import at, run_sql, read_table_rows, to_tuples


def _latest(rows, key, *order):
    return {
        key(row): row
        for row in sorted(rows, key=lambda row: [row[name] for name in order])
    }


def _latest_resources(data_dir, kind=None):
    rows = [
        row
        for row in read_table_rows(data_dir, "cloud_resources")
        if kind in (None, row["kind"])
    ]
    return _latest(rows, lambda row: row["name"], "list_pos")


def _sorted_requests(data_dir, *verbs):
    rows = [
        row for row in read_table_rows(data_dir, "api_requests") if row["verb"] in verbs
    ]
    return sorted(rows, key=lambda row: row["request_id"])


def _deduplicated_log_entries(data_dir):
    return {
        row["entry_id"]: row for row in read_table_rows(data_dir, "log_entries")
    }.values()


class _RawJsonNumber(str):
    """A JSON number as it was written."""


def _parse_json_object(text):
    try:
        tree = json.loads(
            text or "",
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None
    return tree if isinstance(tree, dict) else None


def _serialize_json(node, order=sorted):
    if isinstance(node, dict):
        return "{%s}" % ",".join(
            f"{_serialize_json(key)}:{_serialize_json(node[key], order)}"
            for key in order(node)
        )
    if isinstance(node, list):
        return "[%s]" % ",".join(_serialize_json(element, order) for element in node)
    return (
        str(node)
        if isinstance(node, _RawJsonNumber)
        else json.dumps(node, ensure_ascii=False)
    )


def _as_text(node, order=sorted):
    return node if node is None or type(node) is str else _serialize_json(node, order)


def _iter_leaves(node, path=""):
    if isinstance(node, dict) and (node or not path):
        for key, child in node.items():
            step = (
                ("." if path else "") + key
                if re.fullmatch(r"\w+", key, re.ASCII)
                else f"['{key}']"
            )
            yield from _iter_leaves(child, path + step)
    elif isinstance(node, list) and node:
        for position, child in enumerate(node):
            yield from _iter_leaves(child, f"{path}[{position}]")
    else:
        yield path, node


def _current_bodies(data_dir):
    versions = _latest(
        read_table_rows(data_dir, "asset_versions"),
        lambda row: row["asset_name"],
        "update_time",
        "version_id",
    )
    bodies = {
        name: _parse_json_object(row["body"])
        for name, row in versions.items()
        if not row["deleted"]
    }
    return [(name, body) for name, body in bodies.items() if body is not None]


def asset_flatten_paths(data_dir):
    kinds = {
        str: "string",
        _RawJsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    for name, body in _current_bodies(data_dir):
        for path, leaf in _iter_leaves(body):
            yield name, path, kinds[type(leaf)], _as_text(leaf)


def asset_version_diff(data_dir):
    versions = read_table_rows(data_dir, "asset_versions")
    for pair in pairwise(
        sorted(
            versions,
            key=lambda row: (row["asset_name"], row["update_time"], row["version_id"]),
        )
    ):
        bodies = [
            None if row["deleted"] else _parse_json_object(row["body"]) for row in pair
        ]
        if pair[0]["asset_name"] != pair[1]["asset_name"] or None in bodies:
            continue
        old, new = (
            {path: _serialize_json(leaf) for path, leaf in _iter_leaves(body)}
            for body in bodies
        )
        for sign, own, other in (("-", old, new), ("+", new, old)):
            for path, leaf in own.items():
                if other.get(path) != leaf:
                    yield pair[1]["version_id"], path, sign, pair[1]["asset_name"], leaf


def asset_config_export(data_dir):
    for name, body in _current_bodies(data_dir):
        body.pop("status", None)
        if isinstance(metadata := body.get("metadata"), dict):
            for key in (
                "creationTimestamp",
                "generation",
                "resourceVersion",
                "selfLink",
                "uid",
            ):
                metadata.pop(key, None)
            if isinstance(annotations := metadata.get("annotations"), dict):
                for key in ("creator", "lastModifier", "client-name", "operation-id"):
                    annotations.pop(f"apps.example/{key}", None)
        yield name, _serialize_json(body)


def asset_path_collect(data_dir):
    def follow(node, keys):
        if not keys:
            return [node]
        if not isinstance(node, dict):
            raise LookupError
        child = node.get(keys[0], [])
        return [
            leaf
            for item in (child if isinstance(child, list) else [child])
            for leaf in follow(item, keys[1:])
        ]

    for name, body in _current_bodies(data_dir):
        for path in ("spec.containers.ports.containerPort", "spec.stages.profiles"):
            try:
                texts = {_as_text(leaf) for leaf in follow(body, path.split("."))} - {
                    None
                }
                yield name, path, "ok", sorted(
                    {"" if text == "." else text for text in texts}
                )
            except LookupError:
                yield name, path, "error", None


def asset_unknown_fields(data_dir):
    known = {
        "": "kind metadata spec status",
        "metadata.": "name uid generation creationTimestamp resourceVersion selfLink labels annotations",
        "spec.": "tier replicas cpuShare containers stages",
        "spec.containers[].": "image ports workingDir",
        "spec.containers[].ports[].": "containerPort",
    }

    def unknown(node, prefix):
        allowed = known.get(re.sub(r"\d", "", prefix))
        for key, child in node.items() if allowed and isinstance(node, dict) else ():
            if re.match("[A-Za-z]+_[A-Za-z]", key):
                key = re.sub(
                    "[-_. ][a-z]", lambda found: found[0][1].upper(), key.lower()
                )
            if key not in allowed.split():
                yield prefix + key
            elif isinstance(child, list):
                for position, element in enumerate(child):
                    yield from unknown(element, f"{prefix}{key}[{position}].")
            else:
                yield from unknown(child, f"{prefix}{key}.")

    for row in read_table_rows(data_dir, "asset_versions"):
        for path in set(unknown(_parse_json_object(row["body"]), "")):
            yield row["version_id"], path


class _HtmlTreeParser(HTMLParser):
    """A page as a tree of elements, built with the standard library's parser."""

    def __init__(self, text):
        super().__init__()
        self.stack = [{"tag": "", "children": []}]
        self.feed(text)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = {
            "tag": tag,
            "classes": (dict(attrs).get("class") or "").split(),
            "children": [],
        }
        self.stack[-1]["children"].append(element)
        self.stack += [] if tag in ("br", "img", "meta") else [element]

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.stack) if element["tag"] == tag
        ]
        self.stack = self.stack[: depths[-1]] if depths else self.stack

    def handle_data(self, data):
        self.stack[-1]["children"].append(data)


def listing_cards_extract(data_dir):
    def descendants(element):
        for child in element["children"]:
            yield child
            yield from descendants(child) if isinstance(child, dict) else ()

    def find(element, tag, token):
        return [
            e
            for e in descendants(element)
            if isinstance(e, dict) and e["tag"] == tag and token in e["classes"]
        ]

    for page in read_table_rows(data_dir, "listing_pages"):
        cards = (
            find(_HtmlTreeParser(page["html"] or "").stack[0], "div", "startup-card")
            if page["status_code"] == 200
            else []
        )
        for number, card in enumerate(cards, 1):
            names = [
                "".join(t for t in descendants(h4) if isinstance(t, str))
                for h4 in find(card, "h4", "startup-name")
            ]
            yield page["fetch_id"], number, page["location_slug"], page["page_no"], (
                names[0].strip() if names else None
            )


def traceback_scrub(data_dir):
    complete = r'Traceback \(most recent call last\):\n(  File ".*", line [0-9]+, in .+\n    .+\n)+\S.+'
    for entry in _deduplicated_log_entries(data_dir):
        text = entry["text_payload"] or ""
        if not re.search(complete, text, re.ASCII):
            yield from [(entry["entry_id"], None)] * ("Traceback" in text)
            continue
        sections = [([], [])]
        for line in text.removesuffix("\n").split("\n"):
            if private := re.match(
                r'  File "(.*)vendor-sdk.*", line [0-9]+, in .+', line
            ):
                sections.append(([line.replace(private[1], "")], []))
            else:
                sections[-1][1].append(line)
        lines = [
            line
            for frame, rest in sections
            for line in frame + rest[:1] + ["".join(rest[1:])] * (len(rest) > 1)
        ]
        yield entry["entry_id"], "\n".join(
            [*lines[:-1], lines[-1].partition(":")[0], ""]
        )


_EMAIL_PATTERN = r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
_PHONE_PATTERN = r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}"


def sensitive_text_scan(data_dir):
    def is_card(digits):
        doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
        return (
            13 <= len(digits) <= 19 and sum(map(int, doubled + digits[::-2])) % 10 == 0
        )

    def is_address(numbers):
        return numbers.count(".") == 3 and max(map(int, numbers.split("."))) <= 255

    rules = {
        "EMAIL_ADDRESS": (_EMAIL_PATTERN, lambda quote: "VERY_LIKELY"),
        "PHONE_NUMBER": (
            r"(\+1 )?" + _PHONE_PATTERN,
            lambda quote: "VERY_LIKELY" if quote[0] == "+" else "LIKELY",
        ),
        "IP_ADDRESS": (
            r"[0-9]+(\.[0-9]+)+",
            lambda quote: is_address(quote) and "POSSIBLE",
        ),
        "CREDIT_CARD_NUMBER": ("[0-9]+", lambda quote: is_card(quote) and "LIKELY"),
        "AUTH_TOKEN": ("[0-9a-f]{32,}", lambda quote: "POSSIBLE"),
    }
    for document in read_table_rows(data_dir, "documents"):
        for info_type, (pattern, rate) in rules.items():
            for found in re.finditer(pattern, document["text"] or ""):
                if likelihood := rate(found[0]):
                    yield document[
                        "doc_id"
                    ], info_type, found.start(), likelihood, found[0]


def sensitive_table_scan(data_dir):
    for entry in _deduplicated_log_entries(data_dir):
        texts = {
            "text_payload": entry["text_payload"],
            "request_url": (entry["http_request"] or {}).get("request_url"),
        }
        found = sorted(
            (rank, match.start(), info_type, column, match[0])
            for rank, (column, text) in enumerate(texts.items())
            for info_type, pattern in (
                ("EMAIL_ADDRESS", _EMAIL_PATTERN),
                ("PHONE_NUMBER", r"\+1 " + _PHONE_PATTERN),
            )
            for match in re.finditer(pattern, text or "")
            if at("2024-03-01T12:00") <= entry["logged_at"] <= at("2024-03-30T12:00")
        )
        for number, (_, start, info_type, column, quote) in enumerate(found[:3], 1):
            yield entry["entry_id"], number, entry[
                "project_id"
            ], column, info_type, start, quote


def sensitive_text_redact(data_dir):
    order = [
        "EMAIL_ADDRESS",
        "PHONE_NUMBER",
        "IP_ADDRESS",
        "CREDIT_CARD_NUMBER",
        "AUTH_TOKEN",
    ]
    found = defaultdict(list)
    for doc_id, info_type, start, _, quote in sensitive_text_scan(data_dir):
        found[doc_id].append((start, -len(quote), order.index(info_type)))
    for document in read_table_rows(data_dir, "documents"):
        text = document["text"]
        covered = set()
        stretches = 0
        characters = list(text or "")
        for start, negated_length, rank in sorted(found[document["doc_id"]]):
            for position in set(range(start, start - negated_length)) - covered:
                characters[position] = f"[{order[rank]}]" if position == start else ""
                stretches += position == start
                covered.add(position)
        yield document["doc_id"], text and "".join(characters), stretches, len(covered)


def _non_deleted_rows(data_dir):
    changes = read_table_rows(data_dir, "row_changes")
    rows = _latest(
        changes,
        lambda row: (row["db_name"], row["table_name"], row["row_key"]),
        "source_ts",
        "change_seq",
    )
    return [
        (key, row["payload"])
        for key, row in rows.items()
        if row["change_type"] != "DELETE"
    ]


def store_deidentify(data_dir):
    def without_mail(node):
        if isinstance(node, dict):
            return {key: without_mail(child) for key, child in node.items()}
        if isinstance(node, list):
            return list(map(without_mail, node))
        return (
            re.sub(_EMAIL_PATTERN, "[EMAIL_ADDRESS]", node)
            if type(node) is str
            else node
        )

    masks = {b"holder": "[PERSON_NAME]", b"address": "[STREET_ADDRESS]"}
    masks |= dict.fromkeys([b"tel", b"tel_home", b"tel_work"], "[PHONE_NUMBER]")
    for key, payload in _non_deleted_rows(data_dir):
        for name, value in (_parse_json_object(payload) or {}).items():
            if value is not None and (mask := masks.get(name.encode().lower())):
                yield *key, name, mask, True
            else:
                yield *key, name, _as_text(without_mail(value), list), without_mail(
                    value
                ) != value


def sensitive_store_scan(data_dir):
    found = defaultdict(list)
    for (*table, row_key), payload in _non_deleted_rows(data_dir):
        tree = _parse_json_object(payload)
        for name, value in ({"": payload} if tree is None else tree).items():
            for text in [
                leaf for _, leaf in _iter_leaves(value, "top") if type(leaf) is str
            ]:
                for info_type, pattern in (
                    ("EMAIL_ADDRESS", _EMAIL_PATTERN),
                    ("PHONE_NUMBER", r"(\+1 )?" + _PHONE_PATTERN),
                ):
                    for match in re.finditer(pattern, text):
                        likelihood = (
                            "LIKELY" if match[0].startswith("(") else "VERY_LIKELY"
                        )
                        found[*table, name, info_type, likelihood].append(
                            (row_key, match[0])
                        )
    return [
        (*group, len(own), *[len(set(part)) for part in zip(*own)])
        for group, own in found.items()
    ]


def metric_incidents_snoozed(data_dir):
    snoozes = _latest(
        read_table_rows(data_dir, "alert_snoozes"),
        lambda row: row["snooze_name"],
        "revision",
    ).values()
    snoozes = [
        row
        for row in snoozes
        if row["start_time"] and row["end_time"] and row["start_time"] < row["end_time"]
    ]
    for name, *span, _, _ in to_tuples(
        run_sql(get_expected_sql(metric_threshold_incidents), data_dir)
    ):
        stretches = [
            tuple(time.replace(tzinfo=time.tzinfo or timezone.utc) for time in span)
        ]
        parts = re.fullmatch("projects/([^/]*)/zones/([^/]*)/instances/([^/]*)", name)
        for snooze in snoozes if parts else []:
            only = snooze["resource_filter"] or {}
            applies = only.get("zone") in (None, parts[2]) and only.get(
                "instance_id"
            ) in (None, parts[3])
            if applies and f"projects/{parts[1]}/alertPolicies/cpu-high" in (
                snooze["policies"] or []
            ):
                before = [
                    (start, min(end, snooze["start_time"])) for start, end in stretches
                ]
                after = [
                    (max(start, snooze["end_time"]), end) for start, end in stretches
                ]
                stretches = [
                    (start, end) for start, end in before + after if start < end
                ]
        yield from ((name, *span, *stretch) for stretch in stretches)


def stream_state_report(data_dir):
    moves = {
        "start": "RUNNING",
        "drain": "DRAINING",
        "pause": "PAUSED",
        "fail": "FAILED",
    }
    allowed = {
        "RUNNING": ["drain", "pause", "fail"],
        "DRAINING": ["start", "pause", "fail"],
    }
    events = sorted(
        read_table_rows(data_dir, "stream_events"),
        key=lambda row: (row["event_time"], row["event_id"]),
    )
    now = datetime(2024, 3, 31, tzinfo=timezone.utc)
    changes = defaultdict(dict)
    databases = {}
    streams = {}
    for change in read_table_rows(data_dir, "row_changes"):
        if change["source_ts"] <= now:
            changes[change["db_name"]][change["change_seq"]] = change
    for event in (event for event in events if event["event_time"] <= now):
        name = event["stream_name"]
        time = event["event_time"]
        action = event["action"]
        state, _, cutoff = streams.setdefault(name, ("NOT_STARTED", None, None))
        if action == "create":
            databases.setdefault(name, event["db_name"])
        elif action in allowed.get(state, ["start"]):
            streams[name] = (
                moves[action],
                time,
                now if action == "start" else time if state == "RUNNING" else cutoff,
            )
    for name, (state, since, cutoff) in streams.items():
        own = changes[databases.get(name)].values()
        pending = [
            change["source_ts"]
            for change in own
            if not cutoff or change["received_at"] > cutoff
        ]
        lag = (now - min(pending, default=now)) // timedelta(seconds=1)
        yield name, databases.get(name), state, since, len(own) - len(pending), len(
            pending
        ), lag


def resource_word_search(data_dir):
    def holds(value, term):
        if isinstance(value, dict | list):
            return any(
                holds(part, term)
                for part in (value.values() if isinstance(value, dict) else value)
            )
        return (
            type(value) in (str, int)
            and term.encode().lower() in str(value).encode().lower()
        )

    for row in read_table_rows(data_dir, "cloud_resources"):
        for term in ("HASK", "8443"):
            if columns := sorted(
                name for name in row if name != "list_pos" and holds(row[name], term)
            ):
                yield term, row["list_pos"], columns


def rows_apply_mutations(data_dir):
    layouts = {
        "holder": "(?s).*",
        "tier": "(?s).*",
        "balance": r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
        "active": "true|false",
    }

    def fit(values):
        return {
            name: text
            for name, text in values.items()
            if text is None or re.fullmatch(layouts[name], text)
        }

    changes = [
        row
        for row in read_table_rows(data_dir, "row_changes")
        if row["table_name"] == "accounts"
    ]
    table = {
        key: fit(
            {
                name: _as_text((_parse_json_object(row["payload"]) or {}).get(name))
                for name in layouts
            }
        )
        for key, row in _latest(
            changes,
            lambda row: (row["db_name"], row["row_key"]),
            "source_ts",
            "change_seq",
        ).items()
        if row["change_type"] != "DELETE"
    }
    for request in _sorted_requests(data_dir, "insert_row", "update_row", "delete_row"):
        target = request["row_ref"] or {}
        key = target.get("db_name"), target.get("row_key")
        given = {
            name: text
            for name, text in (request["row_data"] or {}).items()
            if name in layouts
        }
        if target.get("table_name") != "accounts" or None in key:
            continue
        if request["verb"] == "delete_row":
            table.pop(key, None)
        elif fit(given) == given and (key in table) == (
            request["verb"] == "update_row"
        ):
            table.setdefault(key, {}).update(given)
    for key, row in table.items():
        holder, tier, balance, active = map(row.get, layouts)
        yield *key, holder, tier, balance and Decimal(balance) + Decimal(
            "0.00"
        ), active and active == "true"


def name_cache_refresh(data_dir):
    tables = defaultdict(set)
    touched = defaultdict(list)
    for request in _sorted_requests(data_dir, "create", "delete", "list"):
        named = defaultdict(set)
        for table, slash, resource in (
            name.rpartition("/") for name in request["names"] or () if name
        ):
            if slash:
                named[table].add(resource)
        for table, ids in named.items():
            tables[table] = {
                "create": tables[table] | ids,
                "delete": tables[table] - ids,
                "list": ids,
            }[request["verb"]]
            touched[table].append(request["submitted_at"])
    for table, ids in tables.items():
        last = max(touched[table])
        yield from (
            (table, resource, last, last < at("2024-03-17")) for resource in ids
        )


def resource_labels_edit(data_dir):
    resources = _latest_resources(data_dir)
    for request in _sorted_requests(data_dir, "update"):
        if resource := resources.get(request["target"]):
            labels = (resource["labels"] or {}) | (request["update_labels"] or {})
            resource["labels"] = {
                key: labels[key]
                for key in labels
                if key not in (request["remove_labels"] or ())
            }
            if request["clear_description"] or request["description"] is not None:
                resource["description"] = (
                    None if request["clear_description"] else request["description"]
                )
            resource["edits"] = resource.get("edits", 0) + 1
    for name, resource in resources.items():
        labels = [
            f"{key}={value or ''}"
            for key, value in sorted((resource["labels"] or {}).items())
        ]
        yield name, labels, resource["description"], resource.get("edits", 0)


def group_members_edit(data_dir):
    start = {
        name: set(row["members"] or ()) - {None}
        for name, row in _latest_resources(data_dir, "interconnectGroups").items()
    }
    groups = dict(start)
    for request in _sorted_requests(data_dir, "add_members", "remove_members"):
        if (name := request["target"]) in groups:
            names = set(request["names"] or ()) - {None}
            groups[name] = (
                groups[name] | names
                if request["verb"] == "add_members"
                else groups[name] - names
            )
    return [
        (name, sorted(now), len(now - start[name]), len(start[name] - now))
        for name, now in groups.items()
    ]


def cluster_endpoints_edit(data_dir):
    def connections(row):
        return [
            (endpoint or {}).get("connections") or []
            for endpoint in row["endpoints"] or ()
        ]

    def id_sets(row):
        return [set(ids) - {None} for ids in connections(row)]

    clusters = {
        name: id_sets(row)
        for name, row in _latest_resources(data_dir, "clusters").items()
    }
    rejected = defaultdict(int)
    for request in _sorted_requests(data_dir, "add_endpoints", "remove_endpoints"):
        name = request["target"]
        if name not in clusters or any(len(ids) != 2 for ids in connections(request)):
            rejected[name] += 1
        elif request["verb"] == "add_endpoints":
            clusters[name] += id_sets(request)
        else:
            clusters[name] = [
                ids for ids in clusters[name] if ids not in id_sets(request)
            ]
    return [
        (name, [",".join(sorted(ids)) for ids in sets], rejected[name])
        for name, sets in clusters.items()
    ]


def share_clients_remove_once(data_dir):
    def fields(structs):
        return [tuple(struct.values()) for struct in structs or () if struct]

    shares = {
        name: fields(row["allowed_clients"])
        for name, row in _latest_resources(data_dir, "nfsShares").items()
    }
    rejected = defaultdict(int)
    for request in _sorted_requests(data_dir, "remove_clients"):
        clients, wanted = shares.get(request["target"], []), set(
            fields(request["client_keys"])
        )
        if wanted <= {client[:2] for client in clients}:
            for key in wanted:
                clients.remove(next(client for client in clients if client[:2] == key))
        else:
            rejected[request["target"]] += 1
    for name, clients in shares.items():
        yield name, [
            "|".join(part or "" for part in client) for client in clients
        ], rejected[name]


def flag_tokenize(data_dir):
    for request in _sorted_requests(data_dir, "update"):
        if request["argument"] is None:
            continue
        units = re.findall(r"\\?.", request["argument"], re.S)
        tokens = [""]
        for unit in units:
            tokens = (
                [*tokens, unit, ""]
                if unit in (":", ",")
                else [*tokens[:-1], tokens[-1] + unit[-1]]
            )
        if units[-1:] == ["\\"]:
            yield request["request_id"], 0, "error", None
        else:
            for number, token in enumerate(tokens, 1):
                yield request["request_id"], number, (
                    "literal" if number % 2 else "separator"
                ), token


def node_index_select(data_dir):
    def indexes(argument, size):
        if argument.lower() == "all":
            return set(range(size))
        chosen = set()
        for piece in filter(None, argument.split(",")):
            ends = (
                [int(number) for number in piece.split("-")]
                if re.fullmatch("[0-9]+(-[0-9]+)?", piece)
                else [size]
            )
            if ends[-1] >= size or ends != sorted(set(ends)):
                return set()
            chosen.update(range(ends[0], ends[-1] + 1))
        return chosen

    resources = _latest_resources(data_dir, "queuedResources")
    for request in _sorted_requests(data_dir, "select_nodes"):
        if request["target"] not in resources:
            yield request["request_id"], "no_target", None
            continue
        members = resources[request["target"]]["members"] or []
        nodes = [
            members[index]
            for index in sorted(indexes(request["argument"] or "", len(members)))
        ]
        yield request["request_id"], "ok" if nodes else "invalid", nodes or None
