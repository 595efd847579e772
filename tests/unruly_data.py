"""Generate a small extract of dirty data covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted numbers, dates and files. Values are
sampled from short lists to produce duplicate keys, conflicting attributes and tied totals.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tillhouse.schemas import star
from tillhouse.schemas.flat import SALE_FILES, STAGE_CAST, STAGE_TEXT, STAGE_TYPED
from tillhouse.schemas.table import Table

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    None,
    "",
    "a",
    "A",
    " a",
    "é",
    "e\u0301",
    'b,"c"',
    "x\r\ny\n",
    "\\N",
    "～",
    "🐈",
]
IDS = [None, -3, 0, 1, 1, 1, 2, 7, 9, 10, 11, 100, 2**40, 2**62]
COUNTS = [None, -2, 0, 1, 1, 2, 5, 2**31 - 1]
AMOUNTS = [None, "-7.5", "0", "1", "1", "2.5", "7.5", "99.9"]
DAYS = [
    *(
        None,
        "",
        "13/45/2024",
        "2/30/2024",
        "2024-03-05",
        "3/5/24",
        " 1/5/2024",
        "1/5/2024\n",
    ),
    *(
        "1/5/2024",
        "01/05/2024",
        "1/6/2024",
        "2/29/2024",
        "12/31/2023",
        "7/4/2022",
        "3/1/2021",
    )
    * 3,
]
NUMBER_TEXTS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "12,50",
        "2.5",
        "-7.125",
        "1e3",
        ".5",
        "5.",
        "\t7",
        "7\n",
        "٧",
    ),
    *("99.95", "32768", "2147483648", "99999999.995", "9223372036854775808"),
    *("7", " 7 ", "+7", "007", "-0", "1", "2", "3", "10", "11") * 8,
]


def make_dirty_tables(seed: int) -> dict[Table, list[dict]]:
    rng = Random(seed)
    dimensions = {table: _make_dimension(rng, table) for table in star.DIMENSIONS}
    dimensions[star.DIM_DATE] = _make_calendar(rng)
    return {
        SALE_FILES: _make_files(rng),
        STAGE_TEXT: _with_duplicates(rng, [_random_text_row(rng) for _ in range(300)]),
        STAGE_TYPED: _with_duplicates(
            rng, [_random_row(rng, STAGE_TYPED) for _ in range(300)]
        ),
        star.FACT_SALES: _with_duplicates(
            rng, _make_sales(rng, dimensions[star.DIM_DATE])
        ),
        **dimensions,
    }


def csv_text(rows: list[dict], line_sep: str = "\n") -> str:
    """Serialize rows as a point-of-sale CSV export. Missing columns are written as null."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [
        [format_field(row.get(column)) for column in STAGE_TEXT.columns] for row in rows
    ]
    return "".join(
        ",".join(record) + line_sep for record in [STAGE_TEXT.columns, *records]
    )


def _random_value(rng: Random, column: str, dtype: str):
    if column.endswith("_date") and dtype == "string":
        return rng.choice(DAYS)
    if dtype.startswith("decimal"):
        amount = rng.choice(AMOUNTS)
        return amount and Decimal(amount)
    return rng.choice(
        {"string": TEXTS, "bigint": IDS, "int": COUNTS, "date": [None]}[dtype]
    )


def _random_row(rng: Random, table: Table) -> dict:
    return {
        column: _random_value(rng, column, dtype)
        for column, dtype in table.types.items()
    }


def _random_text_row(rng: Random) -> dict:
    values_by_type = {"string": [*TEXTS, "é" * 21], "date": DAYS}
    return {
        column: rng.choice(values_by_type.get(dtype, NUMBER_TEXTS))
        for column, dtype in STAGE_CAST.types.items()
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _make_dimension(rng: Random, table: Table) -> list[dict]:
    """Generate dimension rows for most IDs used in sales, plus one ID with no sales."""
    ids = [*rng.sample(sorted(set(IDS) - {None}), 9), 555]
    if not table.natural_key:
        ids.append(None)
    return [{**_random_row(rng, table), table.key[0]: member_id} for member_id in ids]


def _make_calendar(rng: Random) -> list[dict]:
    """Generate a sparse three-year date dimension with missing months and a null in each column."""
    days = [date(2021, 2, 10) + timedelta(days=n) for n in rng.sample(range(1000), 30)]
    rows = [
        (int(f"{day:%Y%m%d}"), day, day.day, day.month, day.year, (day.month + 2) // 3)
        for day in days
    ]
    records = [dict(zip(star.DIM_DATE.columns, row)) for row in rows]
    for row, column in zip(records, star.DIM_DATE.columns):
        row[column] = None
    return records


def _make_sales(rng: Random, date_rows: list[dict]) -> list[dict]:
    """Generate fact rows for store visits with one to five sales each."""
    date_ids = [19990101, *(row["date_id"] for row in date_rows)]
    sales = []
    for _ in range(150):
        visit = {
            "customer_id": rng.choice(IDS),
            "store_id": rng.choice(IDS[1:]),
            "date_id": rng.choice(date_ids),
        }
        for _ in range(rng.randint(1, 5)):
            supplier = {"supplier_id": rng.choice(IDS[1:])}
            sales.append({**_random_row(rng, star.FACT_SALES), **visit, **supplier})
    return sales


def _make_files(rng: Random) -> list[dict]:
    def make_csv(count: int, line_sep: str = "\n", **overrides) -> str:
        return csv_text(
            [{**_random_row(rng, STAGE_TYPED), **overrides} for _ in range(count)],
            line_sep,
        )

    duplicate_content = make_csv(12)
    contents = [
        make_csv(40),
        make_csv(20, "\r\n"),
        make_csv(5).removesuffix("\n"),
        '\ufeff"id"' + make_csv(5).removeprefix("id"),
        "short,header\n" + make_csv(3).split("\n", 1)[1],
        make_csv(3, product_description="\x01", store_state="\ufeff\uffff"),
        make_csv(2, customer_postal_code="🐈" * 20),
        make_csv(2, customer_postal_code="9" * 21),
        make_csv(2, product_price=" +1.005 "),
        make_csv(2, sale_quantity=""),
        make_csv(2, product_rating="99.95"),
        csv_text([_random_text_row(rng) for _ in range(60)]),
        duplicate_content,
        duplicate_content,
        duplicate_content,
        "",
        "",
        "\n",
        make_csv(0),
        make_csv(3) + "\n",
        make_csv(3) + "," * 48 + "\n",
        make_csv(3) + "," * 50,
        make_csv(3) + "," * 49 + '"cut off',
        make_csv(3) + "," * 49 + '5" bowl or 7" bowl\n',
        make_csv(3) + "," * 49 + '"closed" too early\n',
    ]
    return [
        {
            "file_name": f"export ({index}).csv",
            "delivered_at": datetime(2024, 1, rng.randint(1, 2), tzinfo=UTC),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]
