"""Tests for dump ingestion, invalid order quarantine and the daily quality gate."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ordermill import LakeDataset, with_customers
from ordermill.plans import quarantine
from ordermill.schemas import EXTRACT
from ordermill.sources.dumps import CSV_HEADER, parse_dump_lines, read_dump_lines
from tests.building import customers, extract, generate_orders, table
from tests.comparing import collect_sorted_rows
from tests.measuring import measure_peak_task_memory

# Synthetic dump lines; the second has a deliberately malformed date.
VALID_LINE = '1,2,"Quill, Ada",PL,2026-07-01 10:00:00,completed,5'
MALFORMED_LINE = "3,4,Bo,DE,01.07.2026,completed,5"
FUZZ_ALPHABET = 'a🛒 ,,"""'
CUSTOMER_FIELDS = ("full_name", "country")


@pytest.fixture
def lines(spark, tmp_path):
    (tmp_path / "monday.csv").write_text(
        f"{CSV_HEADER}\r\n{VALID_LINE}\r\n\r\n{MALFORMED_LINE}\r\n"
    )
    return read_dump_lines(spark, str(tmp_path / "*.csv"))


def test_ingestion_splits_dumps_into_orders_and_rejects(spark, lines, tmp_path):
    orders_path = str(tmp_path / "orders")
    rejects_path = str(tmp_path / "rejects")
    quarantine.ingest_dumps(lines, orders_path, rejects_path)
    orders_df = spark.read.parquet(orders_path).drop("file_name")
    assert orders_df.schema == EXTRACT
    assert collect_sorted_rows(orders_df, "order_id", "full_name") == [
        (1, "Quill, Ada")
    ]
    assert collect_sorted_rows(spark.read.parquet(rejects_path)) == [
        ("monday.csv", MALFORMED_LINE, "date")
    ]


def test_strict_ingestion_fails_before_writing(lines, tmp_path):
    output_paths = str(tmp_path / "out" / "orders"), str(tmp_path / "out" / "rejects")
    with pytest.raises(quarantine.MalformedLineError, match="monday.csv.*date"):
        quarantine.ingest_dumps(lines, *output_paths, strict=True)
    assert not (tmp_path / "out").exists()
    quarantine.ingest_dumps(
        lines.where(lines.line_text != MALFORMED_LINE), *output_paths, strict=True
    )


def reference_parse_fields(line: str) -> list[str | None] | None:
    """Parse a CSV line into fields, or return None if a quote is unclosed or misplaced."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else [field or None for field in fields]


def test_fuzzed_quoting_matches_reference_parser(spark):
    rng = random.Random(6)
    fuzzed_lines = {
        f"1,2,{''.join(rng.choices(FUZZ_ALPHABET, k=rng.randrange(10)))},,ok,5"
        for _ in range(9000)
    }
    parsed_df = parse_dump_lines(
        table(spark, "line_text string", [[line] for line in fuzzed_lines])
    )
    for line, reason, *values in collect_sorted_rows(
        parsed_df, "line_text", "reject_reason", *CUSTOMER_FIELDS
    ):
        fields = reference_parse_fields(line)
        is_well_formed = fields is not None and len(fields) == 7
        assert (reason, values) == (
            (None, fields[2:4]) if is_well_formed else ("shape", [None, None])
        )


def test_long_fields_are_not_truncated(spark):
    escaped_field = 'a"",' * 100_000
    rows = [
        [f'1,2,"{escaped_field}",PL,,completed,5'],
        [f'1,2,"{escaped_field},PL,,completed,5'],
    ]
    parsed_df = parse_dump_lines(table(spark, "line_text string", rows))
    expected = [(None, 'a",' * 100_000), ("shape", None)]
    assert collect_sorted_rows(parsed_df, "reject_reason", "full_name") == expected


def test_every_order_is_either_valid_or_quarantined(spark, tmp_path):
    uri = str(tmp_path / "split")
    extract_df = extract(
        spark, {}, {"full_name": "", "total_amount": -1}, {"full_name": None}
    )
    assert quarantine.quarantine_invalid(extract_df, uri) == {
        "no_customer_id": 0,
        "no_name": 2,
        "unknown_status": 0,
        "no_amount": 0,
        "negative_amount": 1,
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{uri}/verdict=valid"), "order_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(uri), *EXTRACT.names
    ) == collect_sorted_rows(extract_df)


def test_peak_task_memory_does_not_grow_with_order_count(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def measure_quarantine_memory(count: int) -> int:
        orders_df = generate_orders(
            spark, count, customer_id=F.when(F.col("id") % 4 > 0, 1)
        )
        extract_df = with_customers(orders_df, customers(spark, {}))
        uri = str(tmp_path / str(count))
        peak_memory = measure_peak_task_memory(
            spark, lambda: quarantine.quarantine_invalid(extract_df, uri)
        )
        assert collect_sorted_rows(
            spark.read.parquet(uri).groupBy("verdict", "reasons").count()
        ) == [
            ("quarantined", "no_customer_id,no_name", count // 4),
            ("valid", "", count - count // 4),
        ]
        return peak_memory

    assert measure_quarantine_memory(1_600_000) <= measure_quarantine_memory(800_000)


@pytest.mark.parametrize("chosen", [None, "0", "9"])
def test_quarantine_restores_session_config(spark, configure, tmp_path, chosen):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    uri = str(tmp_path / "split")
    if chosen:
        configure(config_key, chosen)
    quarantine.quarantine_invalid(extract(spark, {}), uri)
    with pytest.raises(AnalysisException, match="already exists"):
        quarantine.quarantine_invalid(extract(spark, {}), uri)
    assert spark.conf.get(config_key, None) == chosen


def test_quality_gate_publishes_quarantined_day_once_it_passes(spark, lake):
    quarantine_dataset = LakeDataset(spark, lake.root, prefix="held")
    invalid_order = {"total_amount": None}

    audit_df = quarantine.export_with_quality_gate(
        extract(spark, {}, {}, invalid_order), lake, quarantine_dataset
    )
    assert collect_sorted_rows(audit_df, "passed") == [(False,)]
    assert (lake.read(EXTRACT).count(), quarantine_dataset.read(EXTRACT).count()) == (
        0,
        3,
    )

    quarantine.export_with_quality_gate(
        extract(spark, {}, {}, {}, invalid_order), lake, quarantine_dataset
    )
    assert (lake.read(EXTRACT).count(), quarantine_dataset.read(EXTRACT).count()) == (
        3,
        0,
    )

    quarantine.export_with_quality_gate(
        extract(spark, {}, {}, invalid_order), lake, quarantine_dataset
    )
    assert (lake.read(EXTRACT).count(), quarantine_dataset.read(EXTRACT).count()) == (
        0,
        3,
    )
