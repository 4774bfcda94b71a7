"""A small edge-case version of the wallet dataset. All data, including the malformed text, is synthetic."""

import hashlib
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

TEXTS = [
    "plain",
    "",
    None,
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "l1\nl2",
    "a\rb",
    "a\r\nb",
    "\n",
    "back\\slash\\",
    '\\"',
    "#first",
    "=1+1",
    "null",
    "\ttab",
    "日本語🍜",
    "\u2028",
    "007",
    '{"id": 1}',
    "x" * 70_000,
]
TIMES = [
    at("2025-04-01T17:29:59.999999"),
    at("2025-04-01T17:30:00"),
    None,
    at("2020-01-01T00:00:00"),
    at("2025-03-31T17:30:00"),
    at("2025-03-31T17:29:59.999999"),
    at("2024-11-03T08:30:00.000001"),
    at("2024-11-03T09:30:00"),
    at("2024-03-10T02:30:00"),
    at("1969-12-31T23:59:59.5"),
    at("2026-03-01T00:00:00"),
    at("2025-06-15T12:00:00"),
    at("2024-12-01T17:30:00"),
]
AMOUNTS = [
    Decimal("10.50"),
    Decimal("100.00"),
    None,
    Decimal(0),
    Decimal("-0.01"),
    Decimal("1234567890123456789.12"),
]
IDS = [*range(1, 61), -7, 0, 2**53, 2**53 + 1, 2**63 - 1, -(2**63)]
RETENTION_PERIODS = [
    None,
    "",
    " ",
    "6",
    "2.9",
    " 4 ",
    "\t4",
    "4\n",
    "1e1",
    "+5",
    "07",
    "8.",
    ".5",
    "0",
    "-1",
    "abc",
    "3d",
    "3f",
    "0x10",
    "1,5",
    "NaN",
    "Infinity",
    "1e999",
    "1e9",
    "1e19",
    "９",
    "1000",
    "9223372036854775807",
]
RUN_IDS = [f"00000000-0000-4000-8000-0000000001{number:02d}" for number in range(12)]

_INSTANT = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_MONEY = pa.decimal128(22, 2)
_TRANSACTION_COLUMN_TYPES = {
    "id": _LONG,
    "created_at": _INSTANT,
    "account_id": _LONG,
    "kind": _TEXT,
    "amount": _MONEY,
    "charge_request_id": _LONG,
    "settled": pa.bool_(),
    "memo": _TEXT,
    "tags": pa.list_(_TEXT),
    "device": pa.struct({"os": _TEXT, "version": _TEXT}),
}
_REQUEST_COLUMN_TYPES = {
    "id": _LONG,
    "requested_at": _INSTANT,
    "account_id": _LONG,
    "amount": _MONEY,
    "status": _TEXT,
    "approved_at": _INSTANT,
    "value_date": pa.date32(),
    "fee_rate": pa.float64(),
    "fx_rate": pa.decimal128(38, 30),
    "note": _TEXT,
}
_STAGING_COLUMN_TYPES = {
    "id": _LONG,
    "run_id": _TEXT,
    "payload": _TEXT,
    "created_at": _INSTANT,
}


def _build_cyclic_rows(keys, *columns):
    """Build one row per key, cycling through each column's values."""
    return list(zip(keys, *map(cycle, columns), strict=False))


def _build_transactions():
    tags = [None, [], ["a", None, "a"], ['"q"', "x,y", "🍜"], [""]]
    devices = [
        None,
        {"os": None, "version": None},
        {"os": "hand\nset", "version": "1.0"},
        {"os": "", "version": "é"},
    ]
    kinds = ["payment", "", None, "Refund ", "TOPUP"]
    return _build_cyclic_rows(
        IDS,
        TIMES,
        [1, 1, 2, None, 3],
        kinds,
        AMOUNTS,
        [None, 1, 2, 999, 3, 4, 1],
        [True, False, None],
        TEXTS,
        tags,
        devices,
    )


def _build_requests():
    fee_rates = [
        0.0,
        0.00025,
        12345678.5,
        None,
        0.30000000000000004,
        1e22,
        -1.5e-9,
        1.0,
        1e7,
    ]
    fx_rates = [
        None,
        Decimal("0.000000012345678901234567890123"),
        Decimal(0),
        Decimal("99999999.5"),
        Decimal(100),
    ]
    value_dates = [date(2024, 2, 29), None, date(1999, 12, 31)]
    return _build_cyclic_rows(
        IDS,
        TIMES,
        [1, None, 2],
        AMOUNTS,
        ["approved", " pending", "", None],
        TIMES[1:],
        value_dates,
        fee_rates,
        fx_rates,
        TEXTS,
    )


def _build_changes():
    rows_by_id = {row[0]: row for row in _build_transactions()}
    expired_ts = at("2021-05-05T05:05:05")
    october = at("2025-10-15T00:00:00")
    december = at("2025-12-15T00:00:00")

    def build_row(key, **overrides):
        row = (
            dict(
                zip(
                    _TRANSACTION_COLUMN_TYPES,
                    rows_by_id.get(key, rows_by_id[1]),
                    strict=True,
                )
            )
            | {"id": key}
            | overrides
        )
        return tuple(row.values())

    def build_tombstone(key):
        return (key, *[None] * 9)

    changes = [
        (10, october, "update", build_row(1)),
        (11, october, "update", build_row(4, memo="other", tags=[None, "a", "a"])),
        (12, october, "update", build_row(5, kind="topup")),
        (13, december, "update", build_row(5)),
        (14, october, "delete", build_tombstone(6)),
        (14, october, "delete", build_tombstone(6)),
        (15, december, "insert", build_row(6, created_at=expired_ts)),
        (
            16,
            at("2025-09-30T17:35:00"),
            "insert",
            build_row(500, created_at=expired_ts),
        ),
        (
            17,
            at("2025-09-30T17:35:00.000001"),
            "insert",
            build_row(501, created_at=expired_ts),
        ),
        (18, october, "insert", build_row(502, created_at=None)),
        (19, october, "delete", build_tombstone(503)),
        (21, october, "update", build_row(2, amount=None)),
        (20, december, "update", build_row(2, created_at=expired_ts)),
        (22, october, "DELETE", build_row(7, created_at=at("2025-09-01T00:00:00"))),
        (23, october, "update", build_row(9, device={"os": None, "version": None})),
        (24, at("2026-03-01T00:00:00"), "delete", build_tombstone(10)),
    ]
    return [
        (change_id, changed_at, op, *row) for change_id, changed_at, op, row in changes
    ]


def _staging(time_col):
    time_field = f'"{time_col}": "2024-01-01T06:30:00.5+06:30"'
    edge_case_payloads = [
        f'{{"id": 1, {time_field}, "amount": 10.50, "Amount": 10.0, "kind": "payment", "settled": true, "memo": "plain"}}',
        '{"id": "2", "amount": 100, "kind": null, "memo": null, "account_id": "1", "a.b": "p,q", "q\\"k": "\\""}',
        '{"id": "+003", "memo": "", "settled": "false", "nested": {"z": [1.50, null], "a": "é🍜\\n"}, "メモ": "a\\rb"}',
        f'{{"id": 9007199254740995, {time_field}, "amount": 1234567890123456789.12, "memo": " l1\\r\\nl2 ", "note": "",'
        ' "fx_rate": 0.000000012345678901234567890123, "fee_rate": 0.30000000000000004, "value_date": "2024-02-29"}',
        f'{{"id": 701, "{time_col}": "1/2/2024 10:00", "amount": "n/a", "value_date": "2024-02-30", "status": " x"}}',
        '{"id": 701, "memo": 12.50, "note": [], "account_id": 1.5, "": 1, "`": 2, "#": " "}',
        '{"id": null, "spare": null}',
        '{"ID": 4, "slip": {"id": 4}}',
        '[{"id": 4}]',
        "{}",
        '"text"',
        "5",
        "null",
    ]
    invalid_key_payloads = [
        f'{{"id": {text}}}'
        for text in (
            "4.0",
            "4.5",
            '"t-4"',
            "true",
            "[4]",
            '" 4"',
            '"4\\n"',
            '""',
            "9" * 20,
        )
    ]
    overlapping_runs = [
        (run_id, f'{{"id": {key}}}')
        for i, run_id in enumerate(RUN_IDS[:3:-1])
        for key in (800 + i, 801 + i)
    ]
    payloads = [
        *((RUN_IDS[0], payload) for payload in edge_case_payloads * 4),
        *(
            (RUN_IDS[1], payload)
            for payload in [*invalid_key_payloads, '{"id": 1, "amount": 10.51}']
        ),
        (RUN_IDS[2], "[1]"),
        (RUN_IDS[3], '{"id": 20}'),
        ("short", '{"id": 901}'),
        *overlapping_runs,
    ]
    start = at("2025-08-31T17:25:00")
    return [
        (3 * n + 5, *entry, start + timedelta(seconds=n * 75 % 1200))
        for n, entry in enumerate(payloads)
    ]


def _build_archive_files():
    wallet_dir = "cold/wallet_transactions"
    requests_dir = "cold/charge_requests"
    format_name = (
        "wallet_transactions_archive_until_2025-03_1756661700000_{}.csv".format
    )
    wallet_csv = (
        'Amount,account_id,amount,created_at,device,"fee, net",id,kind,memo,settled,"size ""xl"""\n'
        '1,1,10.5,2024-01-31T17:30:00+00:00,[object Object],1,1,payment,"a,""b""\nc",true,\n'
        '1,+1,n/a,2024-01-31T23:59:59.999999+06:30,,,9007199254740992,"",a\rb,TRUE,"x[object Object]"\n'
        ",x,9007199254740991.9,1/2/2024 10:00,,-00090071992547409930.5,900,, pad ,false,\\\n"
        ',1.0,5,2024-01-01T00:00:00,,1e30,1.2E+15,,"""",,\n'
        ",2,7,2023-06-01T00:00:00Z,,,900,fee,日本語🍜,,\n"
    )
    requests_csv = (
        "account_id,amount,approved_at,id,note,requested_at,status,value_date\n"
        "1,5,2024-05-01T00:00:00-07:00,950, a ,2024-04-01T17:30:00+00:00,approved,2024-05-02\n"
        "1,5,,951,,2024-04-01T17:29:59.999999+00:00,,\n2,5,,1,,2025-01-01T00:00:00+00:00,,\n"
        "2,5,,952,,2025-01-01T00:00:00+00:00,,\n2,5,,952,,2020-01-01T00:00:00+00:00,,\n"
        "2,x,x,953,,2025-01-01T00:00:00+00:00,,2024-5-2\n"
    )
    malformed_csvs = [
        None,
        "",
        "id",
        "id\n1",
        'id\n"1\n',
        'id\n1"\n',
        'id\n"1"2\n',
        'id\n "1"\n',
        'id\n"1"\r\n',
        "id,id\n1,1\n",
        'id,"id"\n',
        "id,a\n1\n",
        "id\n1,2\n",
        "id,a\n1,2\n\n",
    ]
    files = [
        (wallet_dir, format_name(RUN_IDS[0]), wallet_csv),
        (wallet_dir, format_name(RUN_IDS[0]), wallet_csv),
        (requests_dir, format_name(RUN_IDS[0]), requests_csv),
        (wallet_dir, f"copy of {RUN_IDS[3]} (1).CSV", "id,ID\n20,1\n,\n"),
        (wallet_dir, "a shorter one", "id\n901\n\n"),
        (wallet_dir, format_name(RUN_IDS[0]) + "\n", "only,a,header\n"),
        (wallet_dir, format_name(RUN_IDS[1]).replace("-03", "-13"), "\n"),
        (
            wallet_dir,
            "a_archive_until_\nb" + format_name(RUN_IDS[1]),
            "id,memo\r\n902,crlf\r\n",
        ),
        *((wallet_dir, format_name(RUN_IDS[4]), text) for text in malformed_csvs),
        *(
            (
                requests_dir,
                "aged",
                f"account_id,requested_at\n{account},2024-04-01T17:29Z\n",
            )
            for account in ("+1", 2, "")
        ),
    ]
    upload_times = cycle(
        map(
            at,
            [
                "2025-01-31T17:30",
                "2025-01-31T17:30",
                "2025-01-31T17:29:59",
                "2025-06-01T00:00",
            ],
        )
    )
    return [
        (f"f{n}", folder, name, next(upload_times), text)
        for n, (folder, name, text) in enumerate(files)
    ]


def _build_run_results():
    def build_body(*results, **fields):
        return json.dumps(
            {"executed": True, "results": list(results), **fields},
            indent=len(results) % 2 or None,
        )

    def build_success(table, moved_count, file_id):
        urls = {"fileUrl": f"store:/cold/{file_id}", "folderUrl": "store:/cold"}
        return {"ok": True, "table": table, "moved": moved_count, **urls}

    failure = {
        "ok": False,
        "table": "t",
        "error": 'Error: t: row 12 is held by "ref_1",\nagain',
    }
    bodies = [
        build_body(
            build_success("t", 5, "f0"),
            build_success("T", 9, "f1"),
            cutoff="2024-07-01T17:30:00.000Z",
            cutoffMonths=6,
            forcedRun=False,
        ),
        build_body(
            failure, cutoff="2024-08-02T00:00:00+06:30", cutoffMonths=0, forcedRun=True
        ),
        build_body(
            {"table": "t"},
            {"ok": True},
            {"ok": None, "skipped": True},
            cutoff="soon",
            cutoffMonths=2.9,
        ),
        build_body(
            {"ok": True, "table": "t", "skipped": True, "moved": 3},
            failure,
            failure,
            cutoffDays=3,
            cutoffMonths=1,
            cutoff="",
        ),
        build_body(
            build_success("t", None, "f2"),
            build_success("u", 1, "lost"),
            build_success("u", 1, "f9"),
            cutoff="2025-01-01T00:00:00Z",
            cutoffDays=1e9,
        ),
        build_body(extra={"executed": False}),
        '{"executed": true, "results": null}',
        ' {"executed": true}\n',
        "{}",
        json.dumps(
            {"executed": False, "reason": "not-first-day-yangon", "results": [failure]}
        ),
        None,
        "",
        "null",
        "runner stopped",
        build_body(failure)[:-3],
        build_body(failure) + " x",
        build_body(failure) + "{}",
        f"[{build_body(failure)}]",
        "{'executed': true}",
        build_body(failure),
        build_body(build_success("t", 0, "f5"), failure),
    ]
    start = at("2024-12-31T17:30:00")
    rows = [
        (f"i{n:02d}", 1 + n % 7 // 5, start + timedelta(days=n // 2 * 31), body)
        for n, body in enumerate(bodies)
    ]
    return rows + rows[::3]


def _build_run_requests():
    times = [
        at("2025-09-30T17:30:00"),
        at("2025-09-30T17:29:59.999999"),
        at("2025-10-01T17:30:00"),
        at("2024-02-29T17:35:00.000999"),
        at("2023-12-31T17:35:00"),
    ]
    force_flags = [None, "1", "true", "TRUE", "true ", " 1", "yes", "", "0"]
    periods = [(months, None) for months in RETENTION_PERIODS] + [
        ("3", days) for days in RETENTION_PERIODS
    ]
    return [
        (n, as_of, *period, force)
        for n, (period, as_of, force) in enumerate(
            _build_cyclic_rows(periods * 2, times, force_flags)
        )
    ]


def _build_legal_holds():
    now = at("2025-09-30T17:35:00")
    microsecond = timedelta(microseconds=1)
    past = at("2023-01-01T00:00:00")
    holds = [
        (1, now, None),
        (1, past, now + microsecond),
        (2, past, now),
        (3, now + microsecond, None),
        (None, past, None),
    ]
    return [(50 - n, *hold, "audit") for n, hold in enumerate(holds)]


def _build_archive_checksums():
    digests = {
        row[0]: hashlib.sha256((row[-1] or "").encode()).hexdigest()
        for row in _build_archive_files()
    }
    earlier = at("2025-01-01T00:00:00")
    later = at("2025-02-01T00:00:00")
    bad_digest = "0" * 64
    entries = [
        ("f0", later, digests["f0"].upper()),
        ("f0", earlier, bad_digest),
        ("f1", later, digests["f1"]),
        ("f1", later, bad_digest),
        ("f2", earlier, digests["f2"]),
        ("f2", later, bad_digest + "\n"),
        ("f3", later, None),
        ("f8", later, digests["f8"]),
        ("f9", later, digests["f9"]),
        ("gone", later, bad_digest),
        ("gone unnoted", later, "x"),
    ]
    return [(n, *entry) for n, entry in enumerate(entries)]


def _tables():
    naive_times = [
        datetime(1998, 1, 1, 17, 29, 59, 999999),
        datetime(1998, 1, 1, 17, 30),
        None,
        datetime(1997, 4, 6, 2, 30),
    ]
    timestamp_ntz = pa.timestamp("us")
    return {
        "wallet_transactions": (_TRANSACTION_COLUMN_TYPES, _build_transactions()),
        "charge_requests": (_REQUEST_COLUMN_TYPES, _build_requests()),
        "transaction_changes": (
            {
                "change_id": _LONG,
                "changed_at": _INSTANT,
                "op": _TEXT,
                **_TRANSACTION_COLUMN_TYPES,
            },
            _build_changes(),
        ),
        "transactions_staging": (_STAGING_COLUMN_TYPES, _staging("created_at")),
        "charge_requests_staging": (_STAGING_COLUMN_TYPES, _staging("requested_at")),
        "archive_files": (
            {
                "file_id": _TEXT,
                "folder": _TEXT,
                "file_name": _TEXT,
                "uploaded_at": _INSTANT,
                "csv_text": _TEXT,
            },
            _build_archive_files(),
        ),
        "run_results": (
            {
                "invocation": _TEXT,
                "site_id": _LONG,
                "recorded_at": _INSTANT,
                "body": _TEXT,
            },
            _build_run_results(),
        ),
        "run_requests": (
            {
                "request_id": _LONG,
                "as_of": _INSTANT,
                "default_months": _TEXT,
                "test_days": _TEXT,
                "force_run": _TEXT,
            },
            _build_run_requests(),
        ),
        "retention_policies": (
            {
                "table_name": _TEXT,
                "run_order": pa.int32(),
                "key_col": _TEXT,
                "time_col": _TEXT,
                "staging": _TEXT,
                "destination": _TEXT,
                "table_months": _TEXT,
            },
            [
                (
                    "wallet_transactions",
                    2,
                    "id",
                    "created_at",
                    "transactions_staging",
                    "cold/wallet_transactions",
                    "",
                ),
                ("absent", 2, "id", "at", "absent_staging", "cold/absent", "1e19"),
                ("nowhere", 1, "id", "at", "nowhere_staging", "", None),
                (
                    "charge_requests",
                    3,
                    "id",
                    "value_date",
                    "charge_requests_staging",
                    "cold/charge_requests",
                    "3.9",
                ),
                (
                    "transaction_changes",
                    4,
                    "change_id",
                    "changed_at",
                    "changes_staging",
                    "cold/changes",
                    " 1 ",
                ),
            ],
        ),
        "legal_holds": (
            {
                "hold_id": _LONG,
                "account_id": _LONG,
                "held_from": _INSTANT,
                "held_until": _INSTANT,
                "reason": _TEXT,
            },
            _build_legal_holds(),
        ),
        "archive_checksums": (
            {
                "checksum_id": _LONG,
                "file_id": _TEXT,
                "recorded_at": _INSTANT,
                "sha256": _TEXT,
            },
            _build_archive_checksums(),
        ),
        "orders": (
            {
                "o_orderkey": _LONG,
                "o_custkey": _LONG,
                "o_orderstatus": _TEXT,
                "o_totalprice": pa.float64(),
                "o_orderdate": timestamp_ntz,
                "o_orderpriority": _TEXT,
            },
            _build_cyclic_rows(
                IDS,
                [1, None, 3],
                TEXTS,
                [0.1, None, 1e-300, 123456789.125, 5e-324],
                naive_times,
                TEXTS[::-1],
            ),
        ),
        "lineitem": (
            {
                "l_orderkey": _LONG,
                "l_linenumber": pa.int32(),
                "l_shipdate": timestamp_ntz,
            },
            _build_cyclic_rows([1, 1, 1, 1, 2, 2, 2, 2, 3], [1, 1, None], naive_times),
        ),
        "events": (
            {"event_id": _LONG, "ts": timestamp_ntz},
            _build_cyclic_rows([1, 2, 3], naive_times),
        ),
        "documents": ({"doc_id": _LONG, "text": _TEXT}, list(enumerate(TEXTS))),
    }


def write(output_dir: Path, with_rows: bool = True) -> str:
    """Write every table to ``output_dir``. If ``with_rows`` is false, all but ``retention_policies`` are empty."""
    for name, (column_types, rows) in _tables().items():
        output_rows = rows if with_rows or name == "retention_policies" else []
        records = [dict(zip(column_types, row, strict=True)) for row in output_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
