"""Output directory maintenance: read the tables maintained by jobs and audit the published documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import sum_or_zero
from mostrador.jobs.publishing import collection_sources, load_documents
from mostrador.operators.selection import (
    create_label_df,
    union_with_labels,
    union_by_name,
)
from mostrador.operators.types import cast_decimals_to_double
from mostrador.storage.documents import (
    JSON_OPTIONS,
    cast_to_document_types,
    read_document_lines,
)
from mostrador.storage.files import list_directory
from mostrador.storage.live import current_rows
from mostrador.storage.snapshots import SnapshotStore
from mostrador.storage.warehouse import Warehouse


def read_table(
    spark: SparkSession, output_dir: str, *, job: str, table: str
) -> DataFrame:
    """Read the latest committed snapshot of tablas/JOB/TABLE in the output directory; safe while the job is running."""
    store = SnapshotStore(spark, Warehouse.at(spark, output_dir).tables(job))
    if not store.has(table):
        raise FileNotFoundError(f"{store.root} has no table {table}")
    return cast_decimals_to_double(current_rows(store, table))


def unused_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the superseded table versions in the output directory, which can be deleted while no job is running."""
    warehouse = Warehouse.at(spark, output_dir)
    stores = (
        SnapshotStore(spark, warehouse.tables(job))
        for job in list_directory(spark, warehouse.tables(""))
    )
    return spark.createDataFrame(
        [(folder,) for store in stores for folder in store.unused_folders()],
        "carpeta string",
    )


def audit_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Check whether each collection in the output directory still exactly matches its stored source rows.

    Row counts alone miss stale or modified collections, so both sides are also compared by checksum: the sum of the
    hashes of each row's values and field names. This takes one scan per side and does not shuffle the rows.
    """
    warehouse = Warehouse.at(spark, output_dir)

    def hash_rows(df: DataFrame, side: int) -> DataFrame:
        # xxhash64 skips nulls, so include null flags to distinguish which field is null.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        return df.select(
            F.lit(side).alias("side"), row_hash.cast("decimal(20,0)").alias("hash")
        )

    hashes_by_collection = {}
    for name, source_df in collection_sources(spark, warehouse).items():
        expected_df = cast_to_document_types(source_df)
        published_df = read_document_lines(spark, warehouse.collection(name)).select(
            F.inline(F.array(F.from_json("value", expected_df.schema, JSON_OPTIONS))),
            F.sort_array(F.json_object_keys("value")).alias("_names"),
        )
        expected_with_names_df = expected_df.withColumn(
            "_names", F.lit(sorted(expected_df.columns))
        )
        hashes_by_collection[name] = hash_rows(expected_with_names_df, 1).unionByName(
            hash_rows(published_df, -1)
        )
    side = F.col("side")
    return (
        union_by_name(
            [
                union_with_labels(hashes_by_collection, "coleccion"),
                create_label_df(spark, hashes_by_collection, "coleccion"),
            ]
        )
        .groupBy("coleccion")
        .agg(
            F.count_if(side == 1).alias("filas"),
            F.count_if(side == -1).alias("documentos"),
            (sum_or_zero(F.col("hash") * side) == 0).alias("conforme"),
        )
    )


def published_documents_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full load and check that every value in every document matches its stored source row.

    Returns one row per collection with its source row count, its document count and whether the contents match.
    """
    root = Warehouse.at(spark, output_dir).root
    load_documents(spark, data_dir, root)
    return audit_documents(spark, root)
