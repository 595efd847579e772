"""Tests for CSV ingestion. All files, including the deliberately corrupted ones, are synthetic."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, rows_of, write_extract
from tests.unruly_data import csv_text, make_dirty_tables
from tillhouse.plans.staging import find_invalid_files, load_staging_rows
from tillhouse.quality.losses import audit_files
from tillhouse.schemas.flat import SALE_FILES, STAGE_TEXT, STAGE_TYPED
from tillhouse.sources import large_files
from tillhouse.sources.csv_records import all_records_fit
from tillhouse.sources.deliveries import DeliveryArchive, DeliveryFolder
from tillhouse.storage.scratch import pin

HEADER = csv_text([])
NULL_FIELDS = "," * 49


@pytest.fixture
def archive_of(spark, tmp_path):
    def make_archive(files: dict[str, str]) -> DeliveryArchive:
        rows = [(name, None, content) for name, content in files.items()]
        return DeliveryArchive(spark, write_extract(tmp_path, {SALE_FILES: rows}))

    return make_archive


def write_files(folder, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_delivery_splits(source):
    return source.read(source.pieces(source.files()))


def loaded(source, table=STAGE_TEXT):
    return load_staging_rows(source, source.files(), table, pin)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arbitrary_text_round_trips(archive_of, line_end):
    rng = Random(1)
    fragments = [*" ,\"\r\n\t\\#'aя🐈", "NULL", "\\N"]

    def random_value(extra_chars: str):
        text = "".join(rng.choices([*fragments, *extra_chars], k=rng.randrange(4)))
        return rng.choice([None, text, text])

    rows = [
        {column: random_value(extra_chars) for column in STAGE_TEXT.columns}
        for extra_chars in ["", "", "", "\x00\x01\ufeff\uffff"] * 50
    ]
    rows.append({"product_description": 'a long "text",\n' * 20_000})
    expected = [("f", *map(row.get, STAGE_TEXT.columns)) for row in rows]
    assert_same_rows(loaded(archive_of({"f": csv_text(rows, line_end)})), expected)


def test_malformed_record_rejects_whole_file_with_reason(archive_of):
    valid_csv = HEADER + NULL_FIELDS + "\n"
    archive = archive_of(
        {
            "sound": valid_csv,
            "no header at all": "",
            "short": valid_csv + NULL_FIELDS[1:],
            "long": valid_csv + NULL_FIELDS + ",\n",
            "blank line": HEADER + "\n" + NULL_FIELDS,
            "cut off": valid_csv + NULL_FIELDS + '"ab',
            "stray quote": valid_csv + NULL_FIELDS + 'a"b"\n',
            "text after quotes": valid_csv + NULL_FIELDS + '"a"b\n',
        }
    )
    assert rows_of(
        find_invalid_files(read_delivery_splits(archive), STAGE_TEXT).drop(
            "record", "bad_offset"
        )
    ) == [
        ("blank line", "not 50 fields", 1),
        ("cut off", "broken quoting", 2),
        ("long", "not 50 fields", 2),
        ("short", "not 50 fields", 2),
        ("stray quote", "broken quoting", 2),
        ("text after quotes", "broken quoting", 2),
    ]
    assert rows_of(loaded(archive).select("file_name")) == [("sound",)]


def test_type_validation_accepts_boundary_values_and_rejects_out_of_range(archive_of):
    rows = {
        "fits": {
            "id": 2**63 - 1,
            "sale_quantity": -(2**31),
            "product_rating": "99.94",
            "product_color": '"' * 50,
            "product_size": "🐈" * 50,
        },
        "empty": {"sale_quantity": ""},
        "long": {"product_color": "x" * 51},
        "overflow": {"id": 2**63},
        "rounded up": {"product_rating": "99.95"},
    }
    splits_df = read_delivery_splits(
        archive_of({name: csv_text([row]) for name, row in rows.items()})
    )
    assert dict(
        find_invalid_files(splits_df, STAGE_TYPED)
        .select("file_name", "reason")
        .collect()
    ) == {
        "empty": "sale_quantity is no int",
        "long": "product_color is longer than 50 characters",
        "overflow": "id is no bigint",
        "rounded up": "product_rating is no decimal(3,1)",
    }


def make_corrupted_files(count: int) -> dict[str, str]:
    """Generate short CSV files with one character randomly inserted, deleted or replaced."""
    rng = Random(2)
    sale = {
        "id": 7,
        "product_rating": "9.9",
        "product_color": "x" * 50,
        "store_name": 'a,"\n',
    }
    files = {}
    for i in range(count):
        text = csv_text([sale, sale], rng.choice(["\n", "\r\n"])).rpartition(
            "supplier_"
        )[2]
        pos = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'"",\r\n9 x\ufeff'])
        files[f"{i}.csv"] = text[:pos] + replacement + text[pos + rng.randrange(2) :]
    return files


def reference_parse_csv(content: str) -> list[list[str | None]]:
    """Parse CSV character by character and return its data records, or [] if it is malformed."""
    text = content.removeprefix("\ufeff")
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        value = None
        if text.startswith('"', pos):
            segments = []
            while text.startswith('"', pos):
                end = text.find('"', pos + 1)
                if end < 0:
                    return []
                segments.append(text[pos + 1 : end])
                pos = end + 1
            value = '"'.join(segments)
        else:
            while pos < len(text) and not text.startswith(
                (",", '"', "\n", "\r\n"), pos
            ):
                value, pos = (value or "") + text[pos], pos + 1
        fields.append(value)
        separator = next(
            (s for s in (",", "\n", "\r\n") if text.startswith(s, pos)), ""
        )
        if not separator and pos < len(text):
            return []
        pos += len(separator)
        if separator != ",":
            records, fields = [*records, fields], []
    return records[1:] if all(len(record) == 50 for record in records[1:]) else []


@pytest.mark.parametrize("large_bytes", [10, 10_000], ids=["block by block", "whole"])
def test_loading_corrupted_files_matches_reference_parser(spark, tmp_path, large_bytes):
    files = make_corrupted_files(400)
    suffixes = ["", "\r", "\n", "\r\n", "\r\r\n", '"a"', '"a"\r', '"a"\r\n']
    for i, (bom_count, suffix) in enumerate(product(range(3), suffixes)):
        files[f"edge {i}.csv"] = "\ufeff" * bom_count + f'"id"\n{NULL_FIELDS}{suffix}'
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    expected = [
        (name, *record) for name in files for record in reference_parse_csv(files[name])
    ]
    folder = DeliveryFolder(spark, str(tmp_path), large_bytes)
    assert 100 < len(expected) < 700
    assert_same_rows(
        load_staging_rows(folder, folder.files(), STAGE_TEXT, pin), expected
    )


@pytest.mark.parametrize(
    "table", [STAGE_TEXT, STAGE_TYPED], ids=lambda table: table.name
)
def test_fast_path_validation_never_accepts_invalid_files(
    archive_of, monkeypatch, table
):
    accepted_df = read_delivery_splits(archive_of(make_corrupted_files(3000))).filter(
        all_records_fit(table)
    )
    assert 100 < accepted_df.count() < 2900
    for fast_path in ("all_records_fit", "plainly_fits"):
        monkeypatch.setattr(
            f"tillhouse.plans.staging.{fast_path}", lambda _: lit(False)
        )
    assert find_invalid_files(accepted_df, table).isEmpty()


def test_fast_path_validation_accepts_valid_files(spark, tmp_path):
    files = {
        "plain.csv": csv_text([{"id": 1}]),
        "marked.csv": "\ufeff" + csv_text([{"store_name": "a\r\nb"}], "\r\n").rstrip(),
        "cut off.csv": csv_text([{"id": 1}]) + '"',
    }
    splits_df = read_delivery_splits(
        DeliveryFolder(spark, write_files(tmp_path, files))
    )
    flagged_df = splits_df.filter(~all_records_fit(STAGE_TYPED))
    assert rows_of(flagged_df.select("file_name")) == [("cut off.csv",)]


@pytest.fixture(scope="module")
def unruly_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries")
    for file in make_dirty_tables(seed=1)[SALE_FILES]:
        (folder / file["file_name"]).write_bytes(file["content"].encode())
    (folder / "notes.txt").write_text("no delivery")
    return str(folder)


@pytest.mark.parametrize("large_bytes", [900, 10**9])
def test_folder_source_matches_archive_source(
    spark, unruly_extract, unruly_folder, large_bytes
):
    folder = DeliveryFolder(spark, unruly_folder, large_bytes)
    archive = DeliveryArchive(spark, unruly_extract)
    assert_same_rows(loaded(folder), loaded(archive))
    expected_audit = [
        *rows_of(audit_files(archive).drop("copy_of")),
        ("notes.txt", "empty", 0),
    ]
    assert_same_rows(audit_files(folder).drop("copy_of"), expected_audit)


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    record = "1" + NULL_FIELDS
    files = make_corrupted_files(60) | {
        "ends a.csv": f"h\r\n{record}\n",
        "ends b.csv": f"h\n{record}\r\n",
        "ends c.csv": f"\ufeffh\n{record}\r\n",
        "two faults.csv": f'h\n{record},\n{record}a"b\n{record}\n',
        "late fault.csv": f"h\n{record}\n{record}\nx{record}\n",
        "garbled too.csv": f"h\n,\n{record}\n\ufffdя".encode() + b"\xd1\n\xff",
    }
    location = write_files(tmp_path, files)

    def collect_results(folder):
        rejected_df = find_invalid_files(read_delivery_splits(folder), STAGE_TYPED)
        return list(
            map(
                rows_of, (audit_files(folder), rejected_df, loaded(folder, STAGE_TYPED))
            )
        )

    audit, rejected, staged = collect_results(DeliveryFolder(spark, location))
    assert collect_results(DeliveryFolder(spark, location, large_bytes=10)) == [
        audit,
        rejected,
        staged,
    ]
    assert {(f"ends {letter}.csv", "ok", 1, None) for letter in "abc"} < set(audit)
    assert {
        ("two faults.csv", "not 50 fields", 1, f"{record},", None),
        ("late fault.csv", "id is no bigint", 3, f"x{record}", None),
        ("garbled too.csv", "not UTF-8", None, None, 60),
    } < set(rejected)


@pytest.mark.parametrize("large_bytes", [100, 10**9])
def test_audit_covers_every_file_in_folder(spark, tmp_path, large_bytes):
    sale_csv = csv_text([{"id": 2**63 - 1, "store_city": "Москва"}])
    valid_names = [
        "_till.csv",
        ".till.csv",
        "day=1/till.csv",
        "_late/a: b/till",
        "till.csv.gz",
    ]
    files = {
        "zero.csv": "",
        "legacy.csv": sale_csv.encode("cp1251"),
        "day=2/till.csv": sale_csv + '"',
    }
    files |= dict.fromkeys(valid_names, sale_csv)
    folder = DeliveryFolder(spark, write_files(tmp_path, files), large_bytes)
    staged_df = loaded(folder, STAGE_TYPED).select("file_name", "id", "store_city")
    assert_same_rows(staged_df, [(name, 2**63 - 1, "Москва") for name in valid_names])
    assert dict(audit_files(folder).select("file_name", "status").collect()) == {
        **dict.fromkeys(valid_names, "ok"),
        "zero.csv": "empty",
        "legacy.csv": "bad_encoding",
        "day=2/till.csv": "malformed",
    }


def test_split_size_stays_bounded_with_unclosed_quote(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "LONGEST_RECORD", 500)
    content = f'h\n{NULL_FIELDS}\n"' + f"{NULL_FIELDS}{'🐈' * 40}\n" * 100
    splits_df = read_delivery_splits(
        DeliveryFolder(spark, write_files(tmp_path, {"f.csv": content}), 101)
    )
    assert splits_df.agg(F.max("length")).first()[0] < 1000
    assert find_invalid_files(splits_df, STAGE_TEXT).first()[:3] == (
        "f.csv",
        "broken quoting",
        2,
    )


@pytest.mark.parametrize("large_bytes", [10, 10_000])
def test_duplicate_file_is_detected_regardless_of_name(spark, tmp_path, large_bytes):
    for name, sale_id in [("a [1] +%20.csv", 1), ("b.CSV", 1), ("c.csv", 2)]:
        (tmp_path / name).write_text(csv_text([{"id": sale_id}]))
    audit_df = audit_files(DeliveryFolder(spark, str(tmp_path), large_bytes))
    assert dict(audit_df.select("file_name", "copy_of").collect()) == {
        "a [1] +%20.csv": None,
        "b.CSV": "a [1] +%20.csv",
        "c.csv": None,
    }
