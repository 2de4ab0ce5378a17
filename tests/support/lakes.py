"""Builders for small test data lakes. All names, phone numbers and addresses are synthetic."""

import os
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cratebook.sources.tables import (
    ALL_TABLES,
    CUSTOMER,
    LINEITEM,
    NATION,
    OFFER_RECORDS,
    ORDER_CHANGES,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
    RawTable,
)

Rows = list[dict]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DEFAULT_LOAD_TIME = datetime(2024, 6, 1)


def sample_lake_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_records(columns: str, *rows: tuple) -> Rows:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_lineitems(columns: str, *rows: tuple) -> Rows:
    """Build one line item per row, each in its own order, with order keys starting at 0."""
    return make_records(
        f"l_orderkey l_linenumber {columns}",
        *((key, 1, *row) for key, row in enumerate(rows)),
    )


def append_data_file(lake: Path | str, table: RawTable, rows: Rows) -> None:
    """Append one Parquet file to the table's directory. Omitted columns are null, except the load timestamp."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, table.schema.split(","))
    )
    table_dir = Path(lake, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [{table.loaded_at: DEFAULT_LOAD_TIME, **row} for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet",
    )


def write_lake(lake: Path, tables: Mapping[RawTable, Rows], files: int = 1) -> str:
    """Write every table, empty unless ``tables`` has rows for it."""
    for table in ALL_TABLES:
        for index in range(files):
            append_data_file(lake, table, tables.get(table, [])[index::files])
    return str(lake)


# Synthetic price-list records that cover malformed input and parsing edge cases.
RAW_OFFER_SAMPLES = [
    None,
    "",
    " ",
    "PS_PARTKEY|PS_SUPPKEY",
    "1|2|3|4",
    "1;2;3;4;x",
    "1|2|3|4.5|plain",
    ' 007 | 2 | -3 | 4.50 | "quoted|bars\\|\nand a break ',
    "1|2|||",
    "1|2| | | ",
    "|2|3|4|x",
    "1\n|2|3|4|x",
    "\t1|2|3|4|x",
    "４２|2|3|4|x",
    "999999999999999999|2|-999999999|999999999999.99|x",
    "1999999999999999999|2|3|4|x",
    "1|2|+3|4|x",
    "1|2|1234567890|4,5|x",
    "1|2|3|4,5|x",
    "1|2|3|4.|x",
    "1|2|3|-4|x",
    "1|2|3|4.567|x",
    "1|2|3|NaN|x",
]
# Midnight cutoffs that jobs filter their input on, plus a time in the DST gap of the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
    datetime(2025, 1, 1),
    datetime(2024, 3, 10, 2, 30),
]
PEAK_PERIOD_STARTS = [
    date(2022, 12, 20),
    date(2023, 12, 15),
    date(2024, 6, 20),
    date(2024, 12, 10),
]


class EdgeCaseTableGenerator:
    """Generate random low-cardinality data with many nulls, ties, duplicates and versions, and one hot key per join."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._orders = [-7, 0, 2**40, *range(1, 88)]
        self._customers = [-3, 0, *range(1, 17)]
        self._suppliers = [0, -2, *range(1, 11)]
        self._parts = [0, -5, *range(1, 13)]

    def build(self) -> dict[RawTable, Rows]:
        rng = self._random
        line_keys = {(self._key(self._orders), number) for number in range(300)}
        line_keys |= {
            (order_key, number)
            for order_key in self._orders[:70]
            for number in range(rng.randint(1, 7))
        }
        offer_keys = {
            (self._hot([*self._parts, 99]), self._hot([*self._suppliers, 99]))
            for _ in range(45)
        }
        return {
            REGION: make_records(
                "r_regionkey r_name r_comment",
                (0, "NORTH", " "),
                (1, "SOUTH", None),
                (2, "NORTH", ""),
            ),
            NATION: make_records(
                "n_nationkey n_name n_regionkey",
                *[
                    (0, "ÅLBY", 0),
                    (1, "BREN", 0),
                    (2, "CORD", 1),
                    (3, "DUNE", None),
                    (4, "EYRE", 9),
                    (5, "BREN", 1),
                ],
            ),
            CUSTOMER: self._versions(
                CUSTOMER, [(key,) for key in self._customers], self._customer
            ),
            SUPPLIER: self._versions(
                SUPPLIER, [(key,) for key in self._suppliers], self._supplier
            ),
            PART: self._versions(PART, [(key,) for key in self._parts], self._part),
            PARTSUPP: self._versions(PARTSUPP, sorted(offer_keys), self._offer),
            ORDERS: self._versions(
                ORDERS, [(key,) for key in self._orders], lambda: self._order("o")
            ),
            LINEITEM: self._versions(LINEITEM, sorted(line_keys, key=str), self._line),
            ORDER_CHANGES: self._with_copies(
                [self._change(seq) for seq in range(-20, 400, 3)]
            ),
            OFFER_RECORDS: [
                {"st_recordkey": key, "st_file": "list.txt", "st_text": text}
                for key, text in enumerate(RAW_OFFER_SAMPLES)
            ],
        }

    def _versions(
        self, table: RawTable, keys: Sequence[tuple], make_values: Callable[[], dict]
    ) -> Rows:
        rows = []
        for key in keys:
            version_count = (
                min(len(keys) // 2, 30)
                if key == keys[0]
                else self._random.choice([1, 1, 2, 3])
            )
            for loaded_at in sorted({self._moment() for _ in range(version_count)}):
                rows.append(
                    {
                        **dict(zip(table.key, key, strict=True)),
                        **make_values(),
                        table.loaded_at: loaded_at,
                    }
                )
        return self._with_copies(rows)

    def _with_copies(self, rows: Rows) -> Rows:
        rows_with_duplicates = rows + self._random.choices(rows, k=len(rows) // 6)
        self._random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def _one_of(self, *values: object) -> object:
        return None if self._random.random() < 0.1 else self._random.choice(values)

    def _hot(self, keys: Sequence[int]) -> int:
        return keys[0] if self._random.random() < 1 / 3 else self._random.choice(keys)

    def _key(self, keys: Sequence[int]) -> int | None:
        return self._one_of(self._hot([*keys, 999]))

    def _amount(self) -> float | None:
        return self._one_of(
            0.0,
            0.1,
            0.2,
            -0.3,
            10.0,
            10.0,
            30.0,
            30.01,
            self._random.randint(1, 10**8) / 100,
        )

    def _day(self) -> date:
        return self._random.choice(PEAK_PERIOD_STARTS) + timedelta(
            self._random.randint(0, 35)
        )

    def _moment(self) -> datetime:
        timestamp = datetime.combine(
            self._day(), self._random.choice([time.min, time(12), time.max])
        )
        return (
            self._random.choice(BOUNDARY_TIMESTAMPS)
            if self._random.random() < 0.2
            else timestamp
        )

    def _customer(self) -> dict:
        other_phones = (f"555-02{number}" for number in range(10, 30))
        return {
            "c_name": self._one_of("Ann & Kin", "Žofie"),
            "c_address": self._one_of(
                "", " ", "1 Élm Row", " 1 élm row ", "1 elm row", *map(str, range(30))
            ),
            "c_phone": self._one_of(
                "n/a", "555-010", "(555) 0100", "555 01 00", *other_phones
            ),
            "c_nationkey": self._key(range(6)),
            "c_acctbal": self._amount(),
            "c_mktsegment": self._one_of("RETAIL", "RETAIL", "retail", " RETAIL", ""),
        }

    def _supplier(self) -> dict:
        return {"s_nationkey": self._key(range(6)), "s_acctbal": self._amount()}

    def _part(self) -> dict:
        return {
            "p_type": self._one_of("CAST", "CAST", "cast", "ÉTAIN"),
            "p_container": self._one_of("BOX", "BOX", "BOX ", ""),
            "p_size": self._one_of(1, 7, 50),
            "p_retailprice": self._amount(),
        }

    def _offer(self) -> dict:
        return {
            "ps_availqty": self._one_of(-4, 0, 1, 3, 8, 20, 2**31 - 1),
            "ps_supplycost": self._amount(),
        }

    def _order(self, prefix: str) -> dict:
        return {
            f"{prefix}_custkey": self._key(self._customers[:-2]),
            f"{prefix}_orderstatus": self._one_of("F", "O", "P", "f", "O ", ""),
            f"{prefix}_totalprice": self._amount(),
            f"{prefix}_orderdate": self._one_of(self._day()),
            f"{prefix}_orderpriority": self._one_of(
                "1-RUSH", "1-RUSH", "1-rush ", "5-STANDBY", " ", "\t"
            ),
        }

    def _line(self) -> dict:
        ship_date = self._day()
        commit_date, receipt_date = (
            self._one_of(ship_date + timedelta(self._random.randint(-1, 4)))
            for _ in range(2)
        )
        is_open = self._random.random() < 0.2
        return {
            "l_partkey": self._key(self._parts[: self._random.choice([4, 12])]),
            "l_suppkey": self._key(self._suppliers[:-1]),
            "l_quantity": self._one_of(-1.0, 0.0, 0.08, 1.0, 1.0, 2.0, 3.3),
            "l_extendedprice": self._amount(),
            "l_discount": self._one_of(0.0, 0.0, 0.05, 0.07, 1.0, 7.0, -0.01),
            "l_tax": self._one_of(0.0, 0.0, 0.08, 1.01),
            "l_returnflag": self._one_of("A", "R", "N", "r", "N ", ""),
            "l_linestatus": self._one_of("F", "F", "O", "f"),
            "l_shipdate": None if is_open else self._one_of(ship_date),
            "l_commitdate": commit_date,
            "l_receiptdate": None if is_open else receipt_date,
            "l_shipmode": self._one_of("SEA", "sea", " AIR", ""),
            "l_comment": self._one_of("", "  ", "📦 a|b\n"),
        }

    def _change(self, seq: int) -> dict:
        changed_at = self._random.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self._random.choice([-1, 0, 900, 3600])
        )
        lag = timedelta(
            hours=self._random.choice([0, 23.5, 24, 24.5]),
            microseconds=self._random.choice([0, 1]),
        )
        return {
            "ch_seq": seq,
            "ch_op": self._random.choice(["I", "U", "U", "D", "d"]),
            "ch_orderkey": self._hot([*self._orders[:25], *range(500, 510)]),
            "ch_changed_at": changed_at,
            "ch_loaded_at": changed_at + lag,
            **self._order("ch"),
        }
