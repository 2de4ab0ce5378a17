"""Raw table definitions.

A key can be ingested again, as an exact duplicate or as a version with a different load time. Rows with
the same key and load time are always duplicates, so the latest record per key is well defined.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class RawTable:
    name: str
    key: tuple[str, ...]
    loaded_at: str | None
    schema: str

    @property
    def short_name(self) -> str:
        """The name without its layer prefix: ``orders`` for ``raw_orders``."""
        return self.name.partition("_")[2]


LINEITEM = RawTable(
    "raw_lineitem",
    key=("l_orderkey", "l_linenumber"),
    loaded_at="l_loaded_at",
    schema="""l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate date, l_commitdate date, l_receiptdate date, l_shipinstruct string, l_shipmode string,
        l_comment string, l_loaded_at timestamp_ntz""",
)
ORDERS = RawTable(
    "raw_orders",
    key=("o_orderkey",),
    loaded_at="o_loaded_at",
    schema="""o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate date,
        o_orderpriority string, o_clerk string, o_shippriority int, o_comment string, o_loaded_at timestamp_ntz""",
)
CUSTOMER = RawTable(
    "raw_customer",
    key=("c_custkey",),
    loaded_at="c_loaded_at",
    schema="""c_custkey bigint, c_name string, c_address string, c_nationkey bigint, c_phone string,
        c_acctbal double, c_mktsegment string, c_comment string, c_loaded_at timestamp_ntz""",
)
SUPPLIER = RawTable(
    "raw_supplier",
    key=("s_suppkey",),
    loaded_at="s_loaded_at",
    schema="""s_suppkey bigint, s_name string, s_address string, s_nationkey bigint, s_phone string,
        s_acctbal double, s_comment string, s_loaded_at timestamp_ntz""",
)
PART = RawTable(
    "raw_part",
    key=("p_partkey",),
    loaded_at="p_loaded_at",
    schema="""p_partkey bigint, p_name string, p_mfgr string, p_brand string, p_type string, p_size int,
        p_container string, p_retailprice double, p_comment string, p_loaded_at timestamp_ntz""",
)
PARTSUPP = RawTable(
    "raw_partsupp",
    key=("ps_partkey", "ps_suppkey"),
    loaded_at="ps_loaded_at",
    schema="""ps_partkey bigint, ps_suppkey bigint, ps_availqty int, ps_supplycost double, ps_comment string,
        ps_loaded_at timestamp_ntz""",
)
NATION = RawTable(
    "raw_nation",
    key=("n_nationkey",),
    loaded_at=None,
    schema="n_nationkey bigint, n_name string, n_regionkey bigint, n_comment string",
)
REGION = RawTable(
    "raw_region",
    key=("r_regionkey",),
    loaded_at=None,
    schema="r_regionkey bigint, r_name string, r_comment string",
)
ORDER_CHANGES = RawTable(
    "raw_order_changes",
    key=("ch_seq",),
    loaded_at="ch_loaded_at",
    schema="""ch_seq bigint, ch_op string, ch_orderkey bigint, ch_custkey bigint, ch_orderstatus string,
        ch_totalprice double, ch_orderdate date, ch_orderpriority string, ch_changed_at timestamp_ntz,
        ch_loaded_at timestamp_ntz""",
)
OFFER_RECORDS = RawTable(
    "stage_offer_records",
    key=("st_recordkey",),
    loaded_at="st_loaded_at",
    schema="st_recordkey bigint, st_file string, st_text string, st_loaded_at timestamp_ntz",
)

# Join keys from a line item to its partsupp record.
PARTSUPP_JOIN_KEYS = {"l_partkey": "ps_partkey", "l_suppkey": "ps_suppkey"}
# Report inputs that grow with business volume and can contain multiple versions per key.
VERSIONED_TABLES = (LINEITEM, ORDERS, CUSTOMER, SUPPLIER, PART, PARTSUPP)
ALL_TABLES = (*VERSIONED_TABLES, NATION, REGION, ORDER_CHANGES, OFFER_RECORDS)
