"""Cleaned DataFrames for an input directory, used as the starting point of every query.

Deduplicating sales requires a full shuffle, which dominates query cost. Set ``spark.mostrador.cleanedDir`` to the
output directory of a nightly run to read the sales, ratings and inventory stored there instead, so the shuffle and
XML parsing run only once a night. Reading raises an error if those datasets were built from different source data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators.sizing import repartition_small_input
from mostrador.plans.cleaning import (
    SALE_COLUMNS,
    clean_catalog,
    clean_customers,
    clean_sales,
    explode_platform_listings,
    compute_game_ratings,
)
from mostrador.plans.stored import (
    INVENTORY_DATASET,
    RATINGS_DATASET,
    SALES_DATASET,
    read_stored_dataset,
)
from mostrador.sources.stock_xml import parse_stock_files, extract_stock_entries
from mostrador.sources.store_log import parse_events
from mostrador.sources.tables import Source, open_source, resolve_source_path
from mostrador.storage.files import Journal, compute_fingerprint
from mostrador.storage.warehouse import Warehouse

CLEANED_DIR_SETTING = "spark.mostrador.cleanedDir"
ORIGIN_JOURNAL = "origen"


@dataclass(frozen=True)
class Retail:
    """Lazy views over ``data_dir``, which holds each source as a Parquet table or as raw files.

    If ``landed_dir`` is set, Parquet sources are read from their raw file copies in that landing directory instead.
    """

    spark: SparkSession
    data_dir: str
    multiline_csv: bool = False
    landed_dir: str | None = None
    opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def is_table(self, source_name: str) -> bool:
        """Return whether the source is stored as Parquet in ``data_dir``."""
        return resolve_source_path(self.spark, self.data_dir, source_name).endswith(
            ".parquet"
        )

    def source(self, source_name: str) -> Source:
        """Open a source, including the validation results for its raw files."""
        source_dir = (
            self.landed_dir
            if self.landed_dir and self.is_table(source_name)
            else self.data_dir
        )
        return open_source(
            self.spark, source_dir, source_name, multiline_csv=self.multiline_csv
        )

    def raw(self, source_name: str) -> DataFrame:
        """Return a source's raw rows, including duplicates and invalid values.

        The DataFrame is memoized so that all callers use the same file listing.
        """
        if source_name not in self.opened:
            self.opened[source_name] = self.source(source_name).rows()
        return self.opened[source_name]

    def fingerprints(
        self, source_names: Iterable[str] = ("ventas", "resenas", "inventario")
    ) -> list[str]:
        """Return source fingerprints for change detection. Defaults to the sources of the reusable stored datasets."""
        return [
            compute_fingerprint(
                self.spark, resolve_source_path(self.spark, self.data_dir, name)
            )
            for name in source_names
        ]

    def sales(self, *columns: str) -> DataFrame:
        """Return the cleaned sales with ``venta_id`` and the given columns, or all columns if none are given."""
        if (stored_df := self._stored(SALES_DATASET)) is not None:
            return stored_df.select("venta_id", *(columns or SALE_COLUMNS))
        return clean_sales(self.raw("ventas"), columns)

    def customers(self) -> DataFrame:
        """Return one row per customer."""
        return clean_customers(self.raw("clientes"))

    def games(self) -> DataFrame:
        """Return one catalog entry per game."""
        return clean_catalog(self.raw("catalogo_juegos"))

    def listings(self) -> DataFrame:
        """Return one row per game and platform in the catalog."""
        return explode_platform_listings(self.games())

    def ratings(self) -> DataFrame:
        """Return one rating per reviewed game."""
        if (stored_df := self._stored(RATINGS_DATASET)) is not None:
            return stored_df
        return compute_game_ratings(self.raw("resenas"))

    def inventory(self) -> DataFrame:
        """Return one row per platform entry in the stores' stock files."""
        if (stored_df := self._stored(INVENTORY_DATASET)) is not None:
            return stored_df
        return extract_stock_entries(
            parse_stock_files(repartition_small_input(self.raw("inventario")))
        )

    def events(self) -> DataFrame:
        """Return one row per valid line of the store log."""
        return parse_events(self.raw("logs_tienda"))

    def _stored(self, dataset_name: str) -> DataFrame | None:
        cleaned_dir = self.spark.conf.get(CLEANED_DIR_SETTING, None)
        if not cleaned_dir:
            return None
        warehouse = Warehouse(cleaned_dir)
        if Journal(self.spark, warehouse.progress(ORIGIN_JOURNAL)).latest != {
            "sources": self.fingerprints()
        }:
            raise ValueError(
                f"the datasets in {cleaned_dir} were not made from {self.data_dir} as it is now"
            )
        return read_stored_dataset(self.spark, warehouse, dataset_name)
