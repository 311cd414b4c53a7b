"""Declared shop tables: schemas, keys, limits, defaults, typed reads and table creation.

Parquet has no primary keys, NOT NULL enforcement or length limits, so each table carries a ``TableSpec`` that
states them; the checks in ``orderflow.operators.constraints`` enforce the spec as set-based queries.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from orderflow.session import use_utc


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    nullable: bool = True
    max_length: int | None = None
    default: object = None  # a literal, or NOW for the job's timestamp


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    stored_as: str
    columns: tuple[ColumnSpec, ...]
    key: str
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        """The declared types; every field is nullable so that rule violations can be read and reported."""
        return StructType(
            [StructField(c.name, _parse_datatype_string(c.dtype), True) for c in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)


NOW = "now"

CUSTOMERS = TableSpec(
    name="customers",
    stored_as="shoppers",
    columns=(
        ColumnSpec("customer_id", "bigint", nullable=False),
        ColumnSpec("name", "string", nullable=False, max_length=100),
        ColumnSpec("email", "string", nullable=False, max_length=100),
        ColumnSpec("country", "string", max_length=50),
        ColumnSpec("created_at", "timestamp_ntz", default=NOW),
    ),
    key="customer_id",
    unique=("email",),
)

PRODUCTS = TableSpec(
    name="products",
    stored_as="products",
    columns=(
        ColumnSpec("product_id", "bigint", nullable=False),
        ColumnSpec("product_name", "string", nullable=False, max_length=100),
        ColumnSpec("category", "string", max_length=50),
        ColumnSpec("price", "decimal(10,2)", nullable=False),
        ColumnSpec("stock_quantity", "int", default=0),
    ),
    key="product_id",
)

ORDERS = TableSpec(
    name="orders",
    stored_as="purchases",
    columns=(
        ColumnSpec("order_id", "bigint", nullable=False),
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("order_date", "timestamp_ntz", default=NOW),
        ColumnSpec("total_amount", "decimal(10,2)"),
        ColumnSpec("status", "string", max_length=20, default="pending"),
    ),
    key="order_id",
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    stored_as="purchase_lines",
    columns=(
        ColumnSpec("order_item_id", "bigint", nullable=False),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("product_id", "bigint"),
        ColumnSpec("quantity", "int", nullable=False),
        ColumnSpec("unit_price", "decimal(10,2)", nullable=False),
    ),
    key="order_item_id",
    foreign_keys=(
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

MARKERS = TableSpec(
    name="markers",
    stored_as="markers",
    columns=(
        ColumnSpec("id", "bigint", nullable=False),
        ColumnSpec("phase", "string", nullable=False),
        ColumnSpec("marker", "string"),
        ColumnSpec("recorded_at", "timestamp_ntz", default=NOW),
    ),
    key="id",
)

PAYLOADS = TableSpec(
    name="payloads",
    stored_as="payloads",
    columns=(
        ColumnSpec("id", "bigint", nullable=False),
        ColumnSpec("payload", "string"),
        ColumnSpec("created_at", "timestamp_ntz", default=NOW),
    ),
    key="id",
)

# Inputs that are not shop tables but are read with a declared schema too.
CHANGES_SCHEMA = (
    "seq bigint, ts timestamp_ntz, arrived_at timestamp_ntz, op string, order_id bigint, customer_id bigint, "
    "order_date timestamp_ntz, total_amount decimal(10,2), status string"
)
SNAPSHOTS_SCHEMA = "snapshot_id string, taken_at timestamp_ntz, last_seq bigint, method string, state string"
SIGNUPS_SCHEMA = "signup_id bigint, name string, email string, country string, received_at timestamp_ntz"
SERVER_LOGS_SCHEMA = "log_offset bigint, pod string, line string"

SHOP_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, MARKERS, PAYLOADS)
}
BY_STORED_NAME: dict[str, TableSpec] = {s.stored_as: s for s in SHOP_TABLES.values()}

# Display names used by the row-count summaries.
DISPLAY_NAMES = {
    "customers": "Customers",
    "products": "Products",
    "orders": "Orders",
    "order_items": "Order Items",
    "payloads": "WAL Demo Blobs",
    "markers": "Markers",
}


def table_path(root: str, stored_name: str) -> str:
    return f"{root.rstrip('/')}/{stored_name}.parquet"


def _schema_of(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def read_declared(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, failing on a file that does not match it.

    Spark would fill a missing column with NULLs and widen some types silently; instead the footer schema of every file is
    compared with the declaration first (metadata reads), and any missing column or other type is an error.
    A missing path fails in the footer read.
    """
    use_utc(spark)
    declared = _schema_of(schema)
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    if len(files) < 2:
        _compare(path, whole.schema, declared)
    else:
        with ThreadPoolExecutor(16) as pool:
            for file, stored in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
                _compare(file, stored, declared)
    return spark.read.schema(declared).parquet(path)


def _compare(path: str, found: StructType, declared: StructType) -> None:
    """Fail if a declared column is missing from a file's schema or has another type there."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path} does not match its declared schema: " + "; ".join(problems))


def scan_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """A shop table read from ``root`` with its declared schema."""
    return read_declared(spark, table_path(root, spec.stored_as), spec.schema)


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "row_changes"), CHANGES_SCHEMA)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "snapshots"), SNAPSHOTS_SCHEMA)


def read_signups(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "signups"), SIGNUPS_SCHEMA)


def read_server_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, table_path(root, "server_logs"), SERVER_LOGS_SCHEMA)


def read_shop(spark: SparkSession, root: str, names=("customers", "products", "orders", "order_items")) -> dict:
    """The named shop tables under ``root``, keyed by logical name."""
    return {n: scan_table(spark, root, SHOP_TABLES[n]) for n in names}


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def write_table(df: DataFrame, root: str, spec: TableSpec, mode: str = "errorifexists") -> str:
    """Write ``df`` as the table ``spec`` under ``root`` (declared column order and types)."""
    path = table_path(root, spec.stored_as)
    conform(df, spec).write.mode(mode).parquet(path)
    return path


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of ``spec`` in declared order, cast to the declared types."""
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def create_table(spark: SparkSession, root: str, spec: TableSpec) -> bool:
    """Create an empty typed table unless one exists; returns whether it was created.

    An existing table and its rows are left untouched (``mode("ignore")``).
    """
    path = table_path(root, spec.stored_as)
    existed = _exists(spark, path)
    if not existed:
        empty_table(spark, spec).write.mode("ignore").parquet(path)
    return not existed


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def describe_specs(spark: SparkSession, specs=None) -> DataFrame:
    """One row per declared column: table, position, name, type, nullability and length limit."""
    specs = specs or list(SHOP_TABLES.values())
    rows = [
        (s.name, i, c.name, _parse_datatype_string(c.dtype).simpleString(), c.nullable, c.max_length)
        for s in specs
        for i, c in enumerate(s.columns, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, nullable boolean, max_length int",
    )
