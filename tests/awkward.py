"""Generate small input tables full of edge cases: nulls, ties, duplicates, skewed keys and malformed text.

All data is synthetic, including the keys, card numbers, tokens and corrupted records.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, write_table

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "A",
    "a",
    "é",
    "e\u0301",
    "🙂",
    "\uffee",
    'q"q',
    "x,y;z",
    "l1\nl2",
    "cr\r\n",
    r"\N",
    "\\",
]
KEYS = ["a", "A", "b", "a-b", "a=", "env", "temp", "é", "🙂", "\uffee", ""]
NUMBERS = [
    None,
    0.0,
    -0.0,
    0.5,
    1.0,
    2.0,
    3.0,
    10.0,
    -4.0,
    1e12,
    float("nan"),
    float("inf"),
    float("-inf"),
]
FLAGS = [None, True, False]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{",
    '{"a":1} junk',
    '{"a":1}{"a":2}',
    "{'a':1}",
    '[{"a":1}]',
]
# Covers every time boundary in the jobs' default configuration.
BOUNDARY_TIMES = [
    *[
        "2024-03-01T12:00",
        "2024-03-02",
        "2024-03-10",
        "2024-03-15",
        "2024-03-16T23:59:59",
        "2024-03-17",
    ],
    *[
        "2024-03-20",
        "2024-03-20T12:30",
        "2024-03-25",
        "2024-03-30",
        "2024-03-30T12:00",
        "2024-03-31",
    ],
]
SENSITIVE_TEXTS = [
    *[
        "a@b.example",
        "x.y+z@m-1.a.example.",
        "a@b.c_d@e.f",
        "@x.y",
        "a@b",
        "a@b.c@d.e",
        "🙂é",
    ],
    *[
        "+1 (200) 555-0100",
        "(200) 555-01999",
        "+1(200) 555-0100",
        "1.2.3.4",
        "1.2.3",
        "1.2.3.4.5",
        "256.1.1.1",
    ],
    *[
        "0001.02.3.255",
        "4111111111111111",
        "4111111111111112",
        "41111111111111110000",
        "0" * 13,
        "0" * 40,
    ],
    *["deadbeef" * 4, "DEADBEEF" * 4, "f" * 31, "word"],
]
STACK_FRAME_TEMPLATE = '  File "{}", line 3, in run\n    call()\n'
TRACEBACKS = [
    "Traceback (most recent call last):\n"
    + "".join(map(STACK_FRAME_TEMPLATE.format, files))
    + ending
    for files in (
        [],
        ["/home/é/vendor-sdk/a.py"],
        ["/x/y.py", "/u/vendor-sdk/u/vendor-sdk/b.py", "/z.py"],
        ["vendor-sdk/a.py", "e/vendor-sdk/e/x\r.py"],
    )
    for ending in (
        "",
        "Error: secret",
        "Error: one\ntwo: three\n",
        "Stop\n\n",
        " indented",
        "E\r\n",
    )
]
PEM_TEMPLATE = "-----BEGIN CERTIFICATE-----\n{}-----END CERTIFICATE-----"
CATALOG = {
    "accounts": {
        "holder": {"data_type": "varchar", "max_length": 2, "is_nullable": False},
        "tier": {"data_type": "enum", "enum_values": ["A", None]},
        "balance": {"data_type": "decimal", "num_scale": 2},
        "active": {"data_type": "boolean"},
        "tel_home": {"data_type": "enum"},
    },
    "sessions": {
        "expires_at": {"data_type": "timestamp"},
        "hits": {"data_type": "bigint"},
    },
    "shipments": {
        "id": {"data_type": "varchar", "max_length": 5, "is_nullable": False},
        "status": {"data_type": "enum", "enum_values": ["A", "a"]},
        "parcels": {"data_type": "bigint"},
        "weight_kg": {"data_type": "decimal", "num_precision": 8, "num_scale": 3},
        "insured": {"data_type": "boolean"},
        "address": {"data_type": "varchar"},
        "tel": {"data_type": "varchar", "max_length": 1},
    },
}


def write_awkward_tables(folder: str, seed: int = 0) -> str:
    """Generate all edge-case input tables and write them to ``folder``."""
    maker = _RowFactory(seed)
    row_counts = {
        "registry_records": 300,
        "listing_pages": 60,
        "country_lines": 400,
        "documents": 80,
        "log_entries": 500,
        "metric_points": 900,
        "row_changes": 900,
        "cloud_resources": 1500,
        "api_requests": 1500,
        "asset_versions": 400,
        "cloud_operations": 300,
        "storage_objects": 400,
        "alert_snoozes": 60,
        "stream_events": 300,
    }
    for name, row_count in row_counts.items():
        rows = [getattr(maker, name)(row_id) for row_id in range(-3, row_count)]
        if name in ("log_entries", "metric_points", "row_changes"):
            rows += maker.sample(rows, row_count // 5) + [maker.choice(rows)] * (
                row_count // 3
            )
        maker.shuffle(rows)
        rows += {
            "metric_points": _high_utilization_metrics,
            "row_changes": _rows_with_pii,
        }.get(name, lambda _: [])(_RowFactory(seed))
        write_table(folder, name, rows)
    catalog_rows = [
        {
            "table_name": table,
            "column_name": name,
            "ordinal_position": position,
            "is_nullable": True,
        }
        | column_spec
        for table, column_specs in CATALOG.items()
        for position, (name, column_spec) in enumerate(column_specs.items())
    ]
    _write_order_tables(folder, _RowFactory(seed))
    return write_table(folder, "column_catalog", catalog_rows)


def _write_order_tables(folder, maker):
    """Write related tables with duplicates, conflicting rows, null keys and orphaned foreign keys.

    Each table is specified by its base row count and the cardinality of each key column.
    """
    tables = {
        "region": (8, {"r_regionkey": 8}),
        "nation": (20, {"n_nationkey": 20, "n_regionkey": 8}),
        "customer": (60, {"c_custkey": 60, "c_nationkey": 21}),
        "supplier": (30, {"s_suppkey": 30, "s_nationkey": 20}),
        "part": (30, {"p_partkey": 30}),
        "orders": (200, {"o_orderkey": 200, "o_custkey": 62}),
        "lineitem": (
            600,
            {"l_orderkey": 205, "l_partkey": 31, "l_suppkey": 31, "l_linenumber": 9},
        ),
    }
    for name, (row_count, cardinalities) in tables.items():
        first_key, rows = next(iter(cardinalities)), []
        for row_id in range(row_count):
            row = {key: maker.randrange(n) for key, n in cardinalities.items()} | {
                first_key: row_id % cardinalities[first_key]
            }
            rows.append(
                {
                    key: None if maker.random() < 0.03 else value
                    for key, value in row.items()
                }
            )
            rows[-1]["amount"] = maker.pick(None, float("nan"), 1.5)
        rows += maker.sample(rows, row_count // 4) + [
            row | {"amount": None} for row in maker.sample(rows, row_count // 10)
        ]
        pq.write_table(pa.Table.from_pylist(rows), f"{folder}/{name}.parquet")


def _high_utilization_metrics(maker):
    """Return metric points with sustained high CPU utilization, for resources that alert snoozes can match."""
    names = [
        f"projects/{p}/zones/{z}/instances/{i}"
        for p in "pq"
        for z in "yz"
        for i in ("a", "b", "a/x")
    ]
    times = [
        at("2024-03-02") + timedelta(minutes=minute) for minute in range(0, 600, 5)
    ]
    base_point = {"metric_type": "cpu/utilization", "metric_kind": "GAUGE"}
    return [
        base_point
        | {
            "point_id": 10_000 + index,
            "resource_name": name,
            "point_time": time,
            "received_at": time,
        }
        | {"reading": maker.pick(0.5, *[1.0] * 15)}
        for index, (name, time) in enumerate(
            (name, time) for name in names for time in times
        )
    ]


def _rows_with_pii(maker):
    """Return row changes with PII at several nesting levels, in JSON keys and in truncated payloads."""

    def make_payload():
        text = maker.joined(SENSITIVE_TEXTS, [" ", "", "\n"], 6)
        payload = maker.members(
            note=[text],
            HOLDER=[None, "", 1.5, {"a": "x"}],
            more=[[1, {"a@b.c": [text, None]}], text],
        )
        return maker.pick(
            *[maker.json(payload)] * 5,
            json.dumps(payload)[:-1],
            json.dumps(payload).replace("@", r"\u0040"),
        )

    overrides = {"table_name": "case_notes", "change_type": "UPDATE"}
    return [
        maker.row_changes(row_id) | overrides | {"payload": make_payload()}
        for row_id in range(10_000, 10_200)
    ]


class _RowFactory(random.Random):
    """Random row generator with one method per table, each building a row for the given ID."""

    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def some(self, source, max_items=3):
        make_element = source if callable(source) else lambda: self.choice(source)
        return self.maybe(
            [self.maybe(make_element()) for _ in range(self.randint(0, max_items))]
        )

    def struct(self, **options):
        return self.maybe(
            {name: self.choice(values) for name, values in options.items()}
        )

    def labels(self, keys=KEYS, values=TEXTS):
        return self.maybe(
            [
                (key, self.choice(values))
                for key in self.sample(keys, self.randint(0, min(3, len(keys))))
            ]
        )

    def time(self):
        return at(self.choice(BOUNDARY_TIMES)) + timedelta(
            microseconds=self.pick(0, 0, 1, -1, 5 * 3600 * 10**6)
        )

    def joined(self, tokens, separators, max_tokens):
        return "".join(
            self.choice(tokens) + self.choice(separators)
            for _ in range(self.randint(0, max_tokens))
        )

    def members(self, **options):
        entries = [
            (key, self.choice(values))
            for key, values in options.items()
            if self.random() < 0.85
        ]
        return dict(self.sample(entries, len(entries)))

    def json(self, obj):
        if self.random() < 0.12:
            return self.choice(MALFORMED_JSON)
        return json.dumps(
            obj, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        ) + self.pick("", " \n")

    def registry_records(self, row_id):
        dates = [
            *[
                "2018-01-01T00:00:00.000",
                "2018-01-01T00:00:00.001",
                "2020-02-29T23:59:59",
                "9999-12-31T00:00:00",
            ],
            *[
                "2019-12-31T23:59:59.9999999",
                "2024-03-10T02:30:00",
                "1500-01-01T00:00:00",
                "2021-02-29T00:00:00",
            ],
            *[
                "2020-01-01T24:00:00",
                "2020-01-01T00:00:60",
                "2020-01-01T00:00:00\n",
                "2020-01-01",
                "",
                None,
                2020,
            ],
        ]
        body = self.members(
            naic_code=["51", "5112", "5100-5199", 5112, " 51", "44", None],
            location_start_date=dates,
            location_end_date=dates,
            location_id=[*TEXTS, 7, True],
            business_name=[*TEXTS, {"a": [1, "é"]}],
            street_address=TEXTS,
            always_null=[None],
            NAIC_CODE=["51"],
        )
        return {"record_no": row_id, "fetched_at": self.time(), "body": self.json(body)}

    def listing_pages(self, row_id):
        html_fragments = [
            *[
                '<div class="startup-card">',
                "<DIV title='a > b' CLASS='x startup-card'>",
                "<div class=startup-card>",
            ],
            *[
                '<div class="Startup-Card">',
                "<div>",
                "</div>",
                "</div>",
                "<span>",
                "</span>",
                "<br>",
                "</p>",
            ],
            *[
                '<h4 class="startup-name">',
                '<h4 class="b\tstartup-name">',
                '<h3 class="startup-name">',
                "</h4>",
            ],
            *[
                '<!-- <div class="startup-card"> -->',
                " A&amp;B ",
                "&nbsp;",
                '"é", 🙂',
                "\n",
                "x\r\ny",
            ],
            *[
                "<SCRIPT>'<h4 class=startup-name>&lt;'</script >",
                '<div data-class="startup-card">',
                "1 < 2 &#39;",
            ],
        ]
        return {
            "fetch_id": row_id,
            "location_slug": self.pick("hot", "hot", "Hot", "", "é,", f"slug{row_id}"),
            "page_no": self.randint(0, 6),
            "fetched_at": self.time(),
            "status_code": self.pick(200, 200, 200, 200, 404, 503, None),
            "html": self.maybe(self.joined(html_fragments, [""], 60)),
        }

    def country_lines(self, row_id):
        texts = [
            "Ostrevia",
            "Ostrevia",
            '"Ostrevia"',
            "ostrevia",
            " ",
            "",
            "NA",
            '"NA"',
            '""',
            '"a,""b"""',
            "é",
            'a"b',
        ]
        measures = [
            "1",
            "-2.5",
            '"3"',
            "10",
            "10",
            "0.1",
            "",
            "NA",
            "NaN",
            "1e3",
            " 1",
            "1.",
            '"1,5"',
            "٣",
        ]
        fields = [
            *self.choices(texts, k=2),
            self.pick("2007", "2007", "7", "20070", "", "-1"),
            *self.choices(measures, k=3),
        ]
        line = ",".join(
            self.pick(
                *[fields] * 8, fields[1:], [*fields, ""], ['"open', *fields[1:]], []
            )
        )
        return {
            "line_id": row_id * 10**12,
            "file_name": f"f{row_id // 90}.csv",
            "line_no": row_id % 90 + 1,
            "line": line + self.pick("", "", "", "\r", "\r\r"),
        }

    def documents(self, row_id):
        return {
            "doc_id": row_id,
            "text": self.maybe(
                self.joined(SENSITIVE_TEXTS, [" ", " ", "", ".", "\n"], 40)
            ),
        }

    def log_entries(self, row_id):
        return {
            "entry_id": row_id,
            "project_id": self.pick("p0", "p0", "p1", "P1", "p2", "p3", "", "unlisted"),
            "service": self.pick("a", "a", "b", "", None),
            "log_name": self.maybe(
                self.pick("x", "audit.example")
                + self.pick(
                    "", "%2F", "%2Frequests", "%2Fstdout", "%2Fstderr%2Fx", "%2fstdout"
                )
            ),
            "logged_at": self.time(),
            "received_at": self.time(),
            "severity": self.pick(
                "DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL", "error", None
            ),
            "http_request": self.struct(
                request_method=TEXTS,
                status=[None, 200, 499, 500],
                request_url=[None, *SENSITIVE_TEXTS[:9]],
                latency_ms=NUMBERS,
            ),
            "text_payload": self.pick(
                self.choice(TEXTS),
                self.choice(TRACEBACKS),
                self.joined(SENSITIVE_TEXTS, [" ", ""], 12),
            ),
        }

    def metric_points(self, row_id):
        time = at(self.pick("2024-03-02", "2024-03-30")) + timedelta(
            seconds=self.randint(-40, 40) * 100
        )
        return {
            "point_id": row_id,
            "resource_name": self.pick(
                "p/instances/a", "p/instances/a", "p/instances/a", "a", ""
            ),
            "metric_type": self.pick("cpu/utilization", "cpu/utilization", "other"),
            "metric_kind": self.pick("GAUGE", "CUMULATIVE", "gauge"),
            "point_time": time + timedelta(microseconds=self.pick(0, 0, 0, 1)),
            "received_at": time
            + timedelta(
                hours=self.pick(0, 1, 1, 50, -500), microseconds=self.pick(0, 1)
            ),
            "reading": self.choice([*NUMBERS, 0.9, 0.95, 1.0, 2.0, 3.0]),
        }

    def row_changes(self, row_id):
        table = self.pick(
            "accounts",
            "accounts",
            "sessions",
            "sessions",
            "shipments",
            "scratch",
            "a/b=é",
            "",
        )
        mixed_type_values = [None, 1, 1.5, True, "true", "12", {"k": [1]}, "🙂🙂"]
        amounts = ["1", "-0.25", "99999.999", "100000", "1.2345", "1.", "+1", "1\n"]
        expiry_times = [self.time().strftime("%Y-%m-%dT%H:%M:%SZ")] * 9 + [
            "2024-02-30T00:00:00Z",
            "2024-03-01T00:00:00.0Z",
        ]
        counts = [0, -1, 2**63 - 1, -(2**63), 2**63, 10**25]
        columns = {
            "accounts": {
                "holder": TEXTS,
                "tier": TEXTS,
                "balance": amounts,
                "active": FLAGS,
                "tel_home": TEXTS,
            },
            "sessions": {"expires_at": expiry_times, "hits": counts},
            "shipments": {
                "id": TEXTS,
                "status": "Aa",
                "parcels": counts[:5],
                "weight_kg": amounts[:4],
                "insured": FLAGS,
            },
        }.get(
            table,
            {
                "address": TEXTS,
                "Address": TEXTS,
                "tel": TEXTS,
                "tel_home": TEXTS,
                "Tel": TEXTS,
            },
        )
        payload = self.members(
            **{
                name: values if self.random() < 0.9 else mixed_type_values
                for name, values in columns.items()
            }
        )
        return {
            "change_seq": row_id,
            "db_name": self.pick(
                "shop_eu", "shop_eu", "shop_us", "shop_apac", "sandbox"
            ),
            "table_name": table,
            "row_key": self.row_key(),
            "change_type": self.pick(
                "SNAPSHOT", "INSERT", "UPDATE", "DELETE", "delete"
            ),
            "source_ts": self.time(),
            "received_at": self.time(),
            "payload": self.json(
                payload | ({"ID": None} if self.random() < 0.05 else {})
            ),
        }

    def alert_snoozes(self, row_id):
        start = at("2024-03-02") + timedelta(
            minutes=5 * self.randint(-5, 120), microseconds=self.pick(0, 0, 1)
        )
        policies = [
            f"projects/{project}/alertPolicies/{name}"
            for project in "pq"
            for name in ("cpu-high",) * 3
        ]
        return {
            "revision": row_id,
            "snooze_name": f"s{self.randint(0, 80)}",
            "policies": self.some(
                [*policies, "projects/p/alertPolicies/cpu-high\n", "cpu-high"]
            ),
            "resource_filter": self.struct(
                zone=["y", "", None, None], instance_id=["a", "A", None, None]
            ),
            "start_time": self.maybe(start),
            "end_time": self.maybe(
                start + timedelta(minutes=self.pick(-5, 0, 1, 5, 5, 30, 90))
            ),
        }

    def stream_events(self, row_id):
        action = self.pick(
            "create",
            "start",
            "start",
            "START",
            "pause",
            "drain",
            "fail",
            "update",
            None,
        )
        return {
            "event_id": row_id,
            "stream_name": self.pick(
                "hot", f"s{self.randint(0, 40)}", f"s{self.randint(0, 40)}"
            ),
            "event_time": self.time(),
            "action": action,
            "db_name": (
                self.pick("shop_eu", "shop_us", "unknown", None)
                if action == "create"
                else None
            ),
        }

    def row_key(self):
        return self.pick(
            "store1#0",
            "store1#0",
            "store23#",
            "store12#1",
            "",
            f"store1#{self.randint(0, 25)}",
        )

    def asset_versions(self, row_id):
        def make_nested_variants(factory):
            return [
                factory(),
                [factory() for _ in range(self.randint(0, 3))],
                [factory()],
                self.pick(None, 5, [None], [[]], "{}"),
            ]

        def make_port():
            return self.members(
                containerPort=[80, "80", None, [1, [2]], ".", "", True],
                container_port=[1],
                Port=[{}],
            )

        def make_container():
            return self.members(
                image=TEXTS,
                ports=make_nested_variants(make_port),
                WORKING_DIR=[1],
                cpu_boost=[0.5],
                **{"a_b.c d-E": [1]},
            )

        annotations = self.members(
            **{"apps.example/creator": TEXTS, "apps.example/Creator": [1], "it's": [[]]}
        )
        spec = self.members(
            tier=[*TEXTS, 1],
            replicas=[1, -2, "3", 4.5, None],
            containers=make_nested_variants(make_container),
            stages=make_nested_variants(
                lambda: self.members(profiles=[self.some(TEXTS), ".", "[1]"])
            ),
        )
        body = self.members(
            metadata=[
                self.members(
                    uid=[1],
                    self_link=[2],
                    annotations=[annotations, None],
                    labels=[dict(self.labels() or ())],
                ),
                3,
            ],
            spec=[spec, spec, spec, [spec], None],
            status=[{"ready": False}, {}],
            **{"": [{"x": "\x01\x7f\u2028/"}]},
        )
        name = self.pick(
            "hot",
            "//h/projects/",
            f"//h/projects/p{row_id % 3}/s/{self.randint(0, 50)}",
            f"{row_id % 40}",
        )
        return {
            "version_id": row_id,
            "asset_name": name,
            "asset_type": "apps.cloud.example/" + self.pick("Service", "Job", "job"),
            "update_time": self.time(),
            "received_at": self.time(),
            "deleted": self.random() < 0.2,
            "body": self.json(self.pick(*[body] * 15, {})),
        }

    def cloud_operations(self, row_id):
        def make_timestamp():
            day_and_time = self.pick(
                "05T00:00:00",
                "05T02:00:00",
                "05T00:01:00",
                "06T02:00:03",
                "10T05:45:00",
                "32T00:00:00",
            )
            utc_offset = self.pick(
                "Z", "Z", "Z", "+02:00", "-03:30", "-23:59", "+24:00", "z", ""
            )
            return self.maybe(
                f"2024-03-{day_and_time}{self.pick('', '.5', '.123', '.9999999', '.')}{utc_offset}"
            )

        details = self.some(
            lambda: self.struct(
                reason=["CONCURRENT_OPERATIONS_QUOTA_EXCEEDED", "other", None]
            )
        )
        return {
            "poll_id": row_id,
            "name": self.pick(
                "hot", f"a/b/c/{row_id % 60}/e", f"a/{row_id % 60}/c/", f"{row_id}"
            ),
            "verb": self.pick("create", "update", "delete", "inspect", None),
            "done": self.pick(True, *FLAGS),
            "error": self.struct(
                code=[None, 4, 5],
                message=[None, "", "🙂" * 80, "🙂" * 81],
                details=[details],
            ),
            "metadata": self.some(
                lambda: self.struct(
                    attribute=["apiVersion", "apiversion"],
                    setting=["v1", "v1internal1", None],
                )
            ),
            "queued_ms": self.pick(None, 0, -1, 1710000000123),
            "create_time": make_timestamp(),
            "end_time": make_timestamp(),
        }

    def storage_objects(self, row_id):
        paths = [
            *[
                "",
                "a",
                "a/",
                "/a//b",
                "a/../b",
                "a/...",
                "a/..b",
                "tmp/x",
                "x/tmp/",
                "x.bak",
                "x.BAK",
                'q"q,*',
                "é/🙂",
            ],
            *[
                "logs/.gz",
                "logs/a/b\n.gz",
                "images/202🙂//.png",
                "images/2024/a/b/c.png",
                "exports/2024/x",
                "Images/x",
            ],
            *[f"manifests/{i}" for i in range(3)],
            *[f"images/{i}" for i in range(30)],
        ]
        manifest_lines = [
            "b,a",
            '"b","a"',
            'b,"q""q,*"',
            "b,é/🙂",
            "b,manifests/0",
            "B,a",
            "b, a",
            "b,",
            'b,""',
            "b",
            "b,a,c",
            'b,"a',
            "",
        ]
        path = self.choice(paths)
        manifest = self.joined(manifest_lines, ["\n", "\r\n"], 25)
        content = (
            manifest
            if path.startswith("manifests")
            else self.pick(*TEXTS, "é" * 9 + "x")
        )
        metadata_keys = [
            "Content-Disposition",
            "Content-Language",
            "Cache-Control",
            "cache-control",
            "x-meta-",
            "Content",
        ]
        target_metadata = [
            ("Content-Language", "en"),
            ("Content-Disposition", "inline"),
            ("k", None),
        ]
        return {
            "revision": row_id,
            "site": self.pick("source", "source", "replica", "replica", "other"),
            "bucket_name": self.pick("b", "b", "c"),
            "object_path": path,
            "size_bytes": self.pick(*[1] * 12, None, 0, -5, 1023, 1024, 2**50),
            "md5_hex": self.pick(
                None,
                "0cc175b9c0f1b6a831c399e269772661",
                "0CC175B9C0F1B6A831C399E269772661",
                "",
            ),
            "mtime": self.pick(None, 1, 2),
            "posix": self.struct(uid=[None, 1], gid=[None], file_mode=[None, "644"]),
            "metadata": self.pick(self.labels(metadata_keys), target_metadata),
            "content": content,
        }

    def resource_name(self, kind):
        if kind in ("projects", "folders", "organizations"):
            return self.pick(
                f"projects/p{self.randint(0, 9)}",
                f"folders/{self.randint(0, 25)}",
                f"{kind}/é",
                "folders/1\n",
            )
        parent = self.pick(
            "p",
            "p",
            "projects/p/zones/us-west1",
            "//h/projects/p/locations/us-east1-b/x/regions/r",
        )
        ids = [
            "a",
            "a",
            "aP",
            "ab",
            "",
            "ma-5",
            "Z9",
            "9a",
            "a_",
            "a b",
            "é",
            "🙂",
            "\uffee",
            "a" * 65,
        ]
        return self.pick(*[f"{parent}/{kind}/{self.choice(ids)}"] * 9, self.choice(ids))

    def endpoints(self):
        ids = ["a", "b", "a,b", None]
        return self.some(
            lambda: {
                "connections": self.maybe(
                    self.choices(ids, k=self.pick(2, 2, 2, 2, 1, 3))
                )
            },
            2,
        )

    def cloud_resources(self, row_id):
        def make_ip_config():
            return self.struct(
                ip_address=[None, "", "192.0.2.1"],
                ports=[self.some([80, 8443, -18443])],
            )

        def make_package():
            return self.struct(
                name=TEXTS[:6],
                versions=[
                    self.some(lambda: self.struct(version=TEXTS, revision=TEXTS))
                ],
            )

        def make_method():
            return self.struct(
                **dict.fromkeys(
                    ["is_list", "resource_arg", "flattened", "pageable", "page_size"],
                    [True, *FLAGS],
                )
            )

        def make_finding():
            return self.struct(
                info_type=["A", "B", "", None], start_pos=[0, 1, None], end_pos=[2]
            )

        def make_zone():
            racks = self.labels(values=["BASE", "EXPANSION", "base", None])
            return self.struct(
                zone_id=[None, "", "--", "a-b", "a-b-c", "a-b-c-d"], rack_types=[racks]
            )

        pem_blocks = [
            PEM_TEMPLATE.format(body)
            for body in ("QUJD\n", "QQ==\r\nQg==\n", "QUJD\n", "", "Q Q\n")
        ]
        priorities = [
            "default",
            "Default",
            "1",
            " +01 ",
            "0",
            "-1",
            "2147483647",
            "2147483648",
            "9" * 30,
            "1.0",
            "\t1",
            None,
        ]
        traffic_options = {
            "delay_ms": [None, 1],
            "loss_ratio": NUMBERS,
            "bandwidth": NUMBERS,
        }
        backup_specs = [None, {"keep_days": None}]
        column_factories = {
            "instances": lambda: {
                "machine": self.struct(
                    guest_cpus=[None, 2, 4], memory_mb=[None, 128, 640, 1029, 2**40]
                ),
                "labels": self.labels(["monitored"], ["true", "true", "True", None]),
            },
            "functions": lambda: {
                "environment": self.choice(TEXTS[:4]),
                "upgrade_info": self.struct(upgrade_state=TEXTS[:3]),
            },
            "runtimes": lambda: {"environment": self.choice(TEXTS)},
            "locations": lambda: {
                "quotas": self.some(
                    lambda: self.struct(
                        metric=[None, "a", "A"],
                        quota_limit=NUMBERS,
                        quota_usage=NUMBERS,
                    ),
                    6,
                ),
                "zones": self.some(make_zone),
            },
            "routes": lambda: {
                "route": self.struct(
                    direction=[None, "INCOMING", "incoming"], imported=FLAGS
                )
            },
            "nodeGroups": lambda: {
                "share_settings": self.struct(
                    share_type=[
                        None,
                        "LOCAL",
                        "ORGANIZATION",
                        "SPECIFIC_PROJECTS",
                        "x",
                    ],
                    project_map=[self.labels()],
                )
            },
            "backupSchedules": lambda: {
                "backup_spec": self.struct(
                    full_spec=backup_specs, incremental_spec=backup_specs
                )
            },
            "certificateMaps": lambda: {
                "lb_targets": self.some(
                    lambda: {"ip_configs": self.some(make_ip_config)}, 2
                )
            },
            "certificates": lambda: {
                "content": self.maybe(
                    self.joined(pem_blocks, ["", "\n", " \v\r\n", "\n", "\xa0"], 2)
                ),
                "members": self.some(["a.example", "a.example.", "", "link-7"]),
            },
            "sshPublicKeys": lambda: {
                "content": self.pick(None, "", "demo AAAB é🙂 x", "demo\tAAAC", "a.c")
            },
            "images": lambda: {
                "packages": self.some(make_package, 4),
                "base_images": self.some(
                    lambda: self.struct(
                        distance=[None, 1, 2], url=[None, "", "a@b//c//d@e@f", "x@y"]
                    )
                ),
            },
            "clusters": lambda: {"endpoints": self.endpoints()},
            "nfsShares": lambda: {
                "allowed_clients": self.some(
                    lambda: self.struct(
                        network=["n", None], cidr=["c", "", None], mount=TEXTS
                    ),
                    12,
                )
            },
            "interconnectGroups": lambda: {"members": self.some(KEYS, 5)},
            "queuedResources": lambda: {"members": self.some(TEXTS, 8)},
            "ingressRules": lambda: {"firewall": self.struct(priority=priorities)},
            "annotations": lambda: {
                "annotation": self.struct(
                    store=["golden", "eval", "x"],
                    record_name=["r", "s", None],
                    findings=[self.some(make_finding, 6)],
                )
            },
            "networkProfiles": lambda: {
                "up_rule": self.struct(**traffic_options),
                "down_rule": self.struct(**traffic_options),
            },
            "apiCollections": lambda: {"methods": self.some(make_method)},
            "versions": lambda: {"parent": self.maybe(self.resource_name("services"))},
            **dict.fromkeys(
                ["projects", "folders", "organizations"],
                lambda: {"parent": self.maybe(self.resource_name("folders"))},
            ),
            **dict.fromkeys(["nodes", "services", "workflows"], dict),
        }
        kind = self.choice(
            [
                *column_factories,
                self.pick(
                    "",
                    "s",
                    "boxesAndBoxes",
                    "URLMaps",
                    "batch",
                    "keys",
                    "éX9Proxies",
                    "a/b",
                ),
            ]
        )
        common_columns = {
            "list_pos": row_id,
            "name": self.resource_name(kind),
            "kind": kind,
            "parent": self.pick("hot", "hot", "other", "", None),
            "feed": self.pick("v1", "v2"),
            "display_name": self.choice(TEXTS),
            "description": self.pick(
                None,
                "",
                "CLOUDY",
                "multicloud",
                "a_cloud",
                "écloud",
                "hAsK",
                "has\u212a",
                "8443",
            ),
            "state": self.pick(
                "RUNNING", "RUNNING", "ACTIVE", "STATE_", "STATE_A_STATE_B", "", None
            ),
            "deprecated": self.pick(
                None, self.struct(state=["OBSOLETE", "obsolete", None])
            ),
            "soft_deleted": self.choice(FLAGS),
            "create_time": self.maybe(self.time()),
            "expire_usec": self.pick(None, 0, -1, 1711843200000000, 1711843199999999),
            "ttl_seconds": self.pick(None, -1, 0, 59, 3600, 93784, 2**31 - 1),
            "labels": self.labels(values=[*TEXTS, "prod", "test"]),
        }
        return common_columns | column_factories.get(kind, dict)()

    def api_requests(self, row_id):
        def make_edit_request(kind, **columns):
            return {"target": self.resource_name(kind), **columns}

        def make_row_request():
            row_data = self.labels(
                ["holder", "tier", "balance", "active", "x"],
                [None, "", "true", "false", "1.5", "-3", "1.234"],
            )
            tables = ["accounts"] * 6 + ["sessions", None]
            return {
                "row_ref": self.struct(
                    db_name=["shop_eu"] * 6 + [None],
                    table_name=tables,
                    row_key=[self.row_key()],
                ),
                "row_data": row_data,
            }

        def make_lookup_request():
            arguments = [
                *TEXTS,
                "/a",
                "P",
                "p/nodes/a",
                "AAA",
                "demo AAAC z",
                " \tAAAB\v",
                "é🙂",
                "a.c",
                "a.*",
                "x\xa0AAAB",
            ]
            target = self.pick("hot", "hot", "other", "", "none")
            return {
                "target": target,
                "argument": self.choice(arguments),
                "display_name": self.pick(None, None, *TEXTS[:5]),
            }

        node_selectors = [
            "0",
            "1",
            "0-1",
            "1-3",
            "1-1",
            "2-1",
            "007",
            "",
            " 1",
            "-1",
            "1-",
            "0-1-2",
            "٣",
            "9" * 25,
            "0-" + "9" * 18,
        ]
        cached_names = [
            "t/a",
            "t/b",
            "t/c",
            "t/",
            "/a",
            "t//a",
            "a",
            f"u{row_id % 20}/a",
            f"u{row_id % 20}/b",
        ]
        column_factories = {
            "update": lambda: make_edit_request(
                "nodes",
                update_labels=self.labels(),
                remove_labels=self.some(KEYS),
                description=self.choice(TEXTS[:3]),
                clear_description=self.choice(FLAGS),
                argument=self.maybe(
                    self.joined(["a", ":", ",", "\\", "🙂", "\n", " "], [""], 8)
                ),
            ),
            "remove_clients": lambda: make_edit_request(
                "nfsShares",
                client_keys=self.some(
                    lambda: self.struct(network=["n", None], cidr=["c", "", None])
                ),
            ),
            "select_nodes": lambda: make_edit_request(
                "queuedResources",
                argument=self.pick(
                    None,
                    "aLl",
                    self.choice(node_selectors),
                    self.joined(node_selectors[:8], [","], 3),
                ),
            ),
            **dict.fromkeys(
                ["add_members", "remove_members"],
                lambda: make_edit_request("interconnectGroups", names=self.some(KEYS)),
            ),
            **dict.fromkeys(
                ["add_endpoints", "remove_endpoints"],
                lambda: make_edit_request("clusters", endpoints=self.endpoints()),
            ),
            **dict.fromkeys(["find", "find_key"], make_lookup_request),
            **dict.fromkeys(
                ["create", "delete", "list"], lambda: {"names": self.some(cached_names)}
            ),
            **dict.fromkeys(
                ["insert_row", "update_row", "delete_row"], make_row_request
            ),
        }
        verb = self.choice(list(column_factories))
        return {
            "request_id": row_id,
            "submitted_at": self.time(),
            "verb": verb,
            "target": "t",
        } | column_factories[verb]()
