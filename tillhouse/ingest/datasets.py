"""Definitions and header validation rules for the four input datasets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.cells import NULL_TOKENS
from tillhouse.sources.tsv import FileRefused


@dataclass(frozen=True)
class Dataset:
    """Parsing and validation rules for one type of input file.

    If ``lenient``, header names are stripped and lowercased, and extra columns are ignored. Otherwise
    names must match the table's columns exactly, with no duplicates. If ``price_sources`` is set, the
    header must contain at least one of them; the first match supplies the price for all records in the file.
    Set ``date_format`` for sources that do not use ``yyyy-MM-dd``.
    """

    name: str
    table: str
    required: tuple[str, ...]
    lenient: bool = False
    price_sources: tuple[str, ...] = ()
    null_tokens: tuple[str, ...] = NULL_TOKENS
    date_format: str | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the raw table."""
        return schemas.SCHEMAS[self.table]

    @property
    def id_column(self) -> str:
        """The business key column. It is not guaranteed to be unique or non-null."""
        return self.schema.names[0]

    @property
    def file_name(self) -> str:
        """The name of the nightly input file."""
        return f"{self.table}.tsv"

    @property
    def cells(self) -> str:
        """The name of the input table that holds the next load's file as unparsed string columns."""
        return f"{self.name}_file"

    @property
    def columns_read(self) -> list[str]:
        """The columns read from the file: the schema columns plus any price source columns."""
        return list(dict.fromkeys([*self.schema.names, *self.price_sources]))

    def check_header(self, header: Sequence[str]) -> list[str]:
        """Validate the header and return its normalized names. Raises :class:`FileRefused` if invalid."""
        names = (
            [name.strip().lower() for name in header] if self.lenient else list(header)
        )
        if missing := [name for name in self.required if name not in names]:
            raise FileRefused(
                "missing_columns", f"the header lacks {', '.join(missing)}"
            )
        if self.price_sources and not set(self.price_sources) & set(names):
            raise FileRefused(
                "no_price_column",
                f"the header has neither {' nor '.join(self.price_sources)}",
            )
        unexpected = [
            name
            for i, name in enumerate(names)
            if name not in self.schema.names or name in names[:i]
        ]
        if unexpected and not self.lenient:
            raise FileRefused(
                "unknown_columns",
                f"{self.table} has no place for {', '.join(unexpected)}",
            )
        return names


CUSTOMERS = Dataset("customers", schemas.CUSTOMERS, required=("signup_date",))
PRODUCTS = Dataset("products", schemas.PRODUCTS, required=("price",))
STORES = Dataset(
    "stores",
    schemas.STORES,
    required=("store_id", "store_name", "city", "region"),
    lenient=True,
)
SALES = Dataset(
    "sales",
    schemas.SALES,
    required=(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
    ),
    lenient=True,
    price_sources=("total_price", "unit_price"),
)
DATASETS = (CUSTOMERS, PRODUCTS, STORES, SALES)
