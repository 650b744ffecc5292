"""Schemas for the warehouse tables and their five source feeds.

Reading, validation, merging and profiling are all derived from these declarations, so a new column only needs to be
added here.
"""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame

STAGING, WAREHOUSE, REPORT = LAYERS = ("staging", "dw", "report")

ARRIVED_AT = "load_datetime"
INSERTED_AT = "dw_insert_datetime"

# Lineage columns that identify a record's source file and position.
SOURCE_LINE_COLUMNS = ("file_name", "line_position")


class Tables(Protocol):
    """Provides table lookup by name, e.g. a warehouse, a snapshot folder or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    A label is a categorical string column that reports group by; loads normalize each value to a canonical spelling.
    `default` is the raw value used when a file omits the column. `loads_into` is the target warehouse column, set
    when its name differs from the feed column's.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    is_label: bool = False
    default: str | None = None
    loads_into: str | None = None

    @property
    def stored_name(self) -> str:
        return self.loads_into or self.name


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key, if any, is the first column. Each parent is joined on its primary key."""

    name: str
    layer: str
    fields: tuple[Field, ...]
    business_id: str | None = None
    parents: tuple["Table", ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def has_surrogate_key(self) -> bool:
        return self.business_id != self.key

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def labels(self) -> list[str]:
        return [field.name for field in self.fields if field.is_label]

    @property
    def clustering(self) -> list[str]:
        """Sort columns for data files, so queries that filter by date can skip most row groups."""
        return [DIM_DATE.key] if DIM_DATE in self.parents else []

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @classmethod
    def plain(cls, name: str, layer: str, /, **column_types: str) -> "Table":
        """Create a table definition without constraints from column names and SQL types."""
        return cls(
            name,
            layer,
            tuple(Field(column, sql_type) for column, sql_type in column_types.items()),
        )

    @classmethod
    def shaped_like(cls, df: DataFrame, name: str, layer: str) -> "Table":
        """Create a table definition without constraints from the schema of `df`."""
        return cls.plain(name, layer, **dict(df.dtypes))


@dataclass(frozen=True)
class Feed:
    """A source feed for one table. Its text columns are listed in file order, with the business key first.

    Loads upsert on the business key, updating the `overwrites` columns of existing rows. If `overwrites` is empty,
    the load is insert-only.
    """

    name: str
    target: Table
    fields: tuple[Field, ...]
    overwrites: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def arrival_order(self) -> list[str]:
        """Sort columns for staged rows: the load timestamp, then the raw values as tie-breakers."""
        return [ARRIVED_AT, *self.columns]

    @property
    def staging(self) -> Table:
        """Staging table holding the latest delivery's records as raw strings."""
        raw_fields = [Field(name, "string") for name in self.columns]
        return Table(f"stg_{self.name}", STAGING, (*raw_fields, timestamp(ARRIVED_AT)))

    @property
    def quarantine(self) -> Table:
        """Table of staged rows rejected during loads."""
        return Table(
            f"rejected_{self.name}",
            STAGING,
            (Field("reason", "string"), *self.staging.fields),
        )

    @property
    def clean(self) -> Table:
        """Table of valid staged rows, deduplicated by business key, with warehouse column names and types."""
        fields = [
            replace(field, name=field.stored_name, loads_into=None)
            for field in self.fields
        ]
        return Table(f"clean_{self.name}", STAGING, (*fields, timestamp(ARRIVED_AT)))

    @property
    def discarded(self) -> Table:
        """Table of staged rows excluded from the clean table."""
        return replace(self.quarantine, name=f"discarded_{self.name}")

    @property
    def violations(self) -> Table:
        """Table of staged rows that caused the latest strict load to reject its batch."""
        violation_fields = (
            Field("constraint", "string"),
            Field("column_name", "string"),
        )
        return Table(
            f"violations_{self.name}",
            STAGING,
            (*violation_fields, *self.staging.fields),
        )

    def field(self, name: str) -> Field:
        """Find a column by its name in the feed or in the warehouse."""
        return next(
            field for field in self.fields if name in (field.name, field.stored_name)
        )


def text(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


def label(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length, is_label=True)


def decimal(
    name: str, precision: int, required: bool = False, default: str | None = None
) -> Field:
    return Field(name, f"decimal({precision},2)", required, default=default)


def flag(name: str, default: str | None = None) -> Field:
    return Field(name, "boolean", required=True, default=default)


def key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def timestamp(name: str) -> Field:
    return Field(name, "timestamp_ntz", required=True)


DIM_DATE = Table(
    "dim_date",
    WAREHOUSE,
    (
        key("date_key"),
        Field("full_date", "date", required=True),
        Field("day", "smallint", required=True),
        Field("month", "smallint", required=True),
        label("month_name", 20, required=True),
        label("quarter", 2, required=True),
        Field("year", "smallint", required=True),
        label("financial_year", 10, required=True),
        Field("week_of_year", "smallint", required=True),
        label("day_of_week", 10, required=True),
        flag("is_weekend", default="N"),
        flag("is_public_holiday", default="N"),
        flag("is_eofy_month", default="N"),
        label("season", 10, required=True),
    ),
    business_id="date_key",
)

DIM_SUPPLIER = Table(
    "dim_supplier",
    WAREHOUSE,
    (
        key("supplier_key"),
        text("supplier_id", 20, required=True),
        text("supplier_name", 200, required=True),
        label("country", 100),
        label("category", 100),
        Field("lead_time_days", "int"),
        decimal("reliability_score", 4),
        Field("contract_start", "date"),
        Field("payment_terms_days", "int"),
        flag("is_preferred", default="N"),
        timestamp(INSERTED_AT),
    ),
    business_id="supplier_id",
)

DIM_PRODUCT = Table(
    "dim_product",
    WAREHOUSE,
    (
        key("product_key"),
        text("product_id", 20, required=True),
        text("product_name", 200, required=True),
        label("category", 100, required=True),
        label("subcategory", 100, required=True),
        label("brand", 100),
        text("supplier_id", 20),
        decimal("unit_cost_aud", 10, required=True),
        decimal("unit_price_aud", 10, required=True),
        decimal("weight_kg", 5),
        label("country_of_origin", 100),
        flag("is_active", default="Y"),
        timestamp(INSERTED_AT),
    ),
    business_id="product_id",
)

DIM_STORE = Table(
    "dim_store",
    WAREHOUSE,
    (
        key("store_key"),
        text("store_id", 20, required=True),
        text("store_name", 200, required=True),
        label("city", 100, required=True),
        label("state", 3, required=True),
        text("postcode", 10),
        label("store_type", 50),
        Field("open_date", "date"),
        Field("floor_area_sqm", "int"),
        flag("is_active", default="Y"),
        timestamp(INSERTED_AT),
    ),
    business_id="store_id",
)

FACT_SALES = Table(
    "fact_sales",
    WAREHOUSE,
    (
        key("sale_key"),
        text("sale_id", 20, required=True),
        key("date_key"),
        key("product_key"),
        key("store_key"),
        label("channel", 50, required=True),
        Field("quantity", "int", required=True),
        decimal("unit_price_aud", 10, required=True),
        decimal("discount_pct", 5, required=True, default="0"),
        decimal("net_unit_price", 10, required=True),
        decimal("revenue_aud", 12, required=True),
        decimal("cost_aud", 12, required=True),
        decimal("gross_profit_aud", 12, required=True),
        decimal("gst_aud", 10, required=True),
        label("payment_method", 50),
        timestamp(INSERTED_AT),
    ),
    business_id="sale_id",
    parents=(DIM_PRODUCT, DIM_STORE, DIM_DATE),
)

DQ_LOG = Table(
    "dq_log",
    WAREHOUSE,
    (
        key("log_id"),
        key("run_id"),
        text("check_name", 200, required=True),
        text("table_name", 100, required=True),
        text("check_type", 50, required=True),
        text("status", 10, required=True),
        Field("records_checked", "bigint"),
        Field("records_failed", "bigint"),
        text("details", 500),
        timestamp("run_datetime"),
    ),
)


def _fields_between(table: Table, first: str, last: str) -> tuple[Field, ...]:
    return table.fields[table.columns.index(first) : table.columns.index(last) + 1]


def _alias_field(name: str, field: Field) -> Field:
    return replace(field, name=name, loads_into=field.name)


_DATE_ID = _alias_field("date_id", DIM_DATE.field("date_key"))

DATE_FEED = Feed(
    "date",
    DIM_DATE,
    (
        _DATE_ID,
        _alias_field("date", DIM_DATE.field("full_date")),
        *_fields_between(DIM_DATE, "day", "season"),
    ),
)
SUPPLIER_FEED = Feed(
    "supplier",
    DIM_SUPPLIER,
    _fields_between(DIM_SUPPLIER, "supplier_id", "is_preferred"),
    overwrites=("supplier_name", "reliability_score", "is_preferred"),
)
PRODUCT_FEED = Feed(
    "product",
    DIM_PRODUCT,
    _fields_between(DIM_PRODUCT, "product_id", "is_active"),
    overwrites=("product_name", "unit_cost_aud", "unit_price_aud", "is_active"),
)
STORE_FEED = Feed(
    "store",
    DIM_STORE,
    _fields_between(DIM_STORE, "store_id", "is_active"),
    overwrites=("store_name", "floor_area_sqm", "is_active"),
)
SALES_FEED = Feed(
    "sales",
    FACT_SALES,
    (
        FACT_SALES.field("sale_id"),
        _DATE_ID,
        text("product_id", 20),
        text("store_id", 20),
        *_fields_between(FACT_SALES, "channel", "payment_method"),
    ),
)

DIMENSION_FEEDS = (DATE_FEED, SUPPLIER_FEED, PRODUCT_FEED, STORE_FEED)
FEEDS = (*DIMENSION_FEEDS, SALES_FEED)

STAR_TABLES = tuple(feed.target for feed in FEEDS)
STAGING_TABLES = tuple(feed.staging for feed in FEEDS)
TABLES = {table.name: table for table in (*STAGING_TABLES, *STAR_TABLES, DQ_LOG)}
