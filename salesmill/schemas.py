"""Schema definitions for the five source tables and the published tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

TEXT = "string"
MONEY = "decimal(10,2)"
INTEGER = "int"
INDEX = "bigint"


@dataclass(frozen=True)
class Field:
    """A column definition."""

    name: str
    type: str = TEXT
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a target table: columns, primary key and maximum string length."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    max_text_length: int | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def without(self, *columns: str) -> TableSpec:
        """Return a copy of this spec with ``columns`` removed from both the fields and the key."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in columns),
            key=tuple(name for name in self.key if name not in columns),
        )


# Expected columns of each source, in file order. All are nullable strings.
SOURCE_COLUMNS = {
    "orders": (
        "id",
        "customer_id",
        "purchase_ts",
        "product_id",
        "currency",
        "local_price",
        "usd_price",
        "purchase_platform",
    ),
    "order_status": ("order_id", "purchase_ts", "ship_ts", "delivery_ts", "refund_ts"),
    "customers": (
        "id",
        "marketing_channel",
        "account_creation_method",
        "country_code",
        "created_on",
    ),
    "geo_lookup": ("country", "region", "currency"),
    "products": ("product_id", "product_name", "category", "specs", "price_usd"),
}
ALL_SOURCE_COLUMNS = tuple(
    dict.fromkeys(column for columns in SOURCE_COLUMNS.values() for column in columns)
)

ROW_INDEX = "row_index"

# The columns of the three published tables.
_ORDER_FIELDS = (
    Field("order_id", required=True),
    Field("customer_id", required=True),
    Field("product_id", required=True),
    Field("currency"),
    Field("local_price", MONEY),
    Field("usd_price", MONEY),
    Field("purchase_platform"),
    Field("purchase_ts"),
    Field("ship_ts"),
    Field("delivery_ts"),
    Field("refund_ts"),
)
_CUSTOMER_FIELDS = (
    Field("customer_id", required=True),
    Field("marketing_channel"),
    Field("account_creation_method"),
    Field("created_on"),
    Field("country"),
    Field("region"),
    Field("currency"),
)
_PRODUCT_FIELDS = (
    Field("product_id", required=True),
    Field("product_name"),
    Field("category"),
    Field("specs"),
    Field("price_usd", INTEGER),
)

# Extract tables have a string length limit and no primary keys.
EXTRACT_TABLES = {
    "orders": TableSpec("orders", _ORDER_FIELDS, max_text_length=255),
    "customers": TableSpec("customers", _CUSTOMER_FIELDS, max_text_length=255),
    "products": TableSpec("products", _PRODUCT_FIELDS, max_text_length=255),
}

# Database tables have primary keys and unbounded strings. Order ids repeat across lines, so orders use a surrogate key.
DATABASE_TABLES = {
    "orders": TableSpec(
        "orders",
        (Field(ROW_INDEX, INDEX, required=True), *_ORDER_FIELDS),
        key=(ROW_INDEX,),
    ),
    "customers": TableSpec("customers", _CUSTOMER_FIELDS, key=("customer_id",)),
    "products": TableSpec("products", _PRODUCT_FIELDS, key=("product_id",)).without(
        "specs"
    ),
}

# Database tables as populated from the sources, before the surrogate key is added to orders.
DATABASE_CONTENT_SPECS = {
    name: spec.without(ROW_INDEX) for name, spec in DATABASE_TABLES.items()
}

# Columns a load owns when geography and category columns are maintained externally.
OWNED_COLUMN_SPECS = {
    "customers": DATABASE_TABLES["customers"].without("country", "region", "currency"),
    "products": DATABASE_TABLES["products"].without("category"),
}
