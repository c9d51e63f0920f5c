"""Read and write tar archives of raw files in the ``_paquetes`` subdirectory of a source's raw directory.

Each individual file requires several driver and file system calls, which for small files cost far more than the read.
An archive holds thousands of files with their names and bytes unchanged, and is packed or unpacked by a single task.
"""

from __future__ import annotations

import io
import tarfile
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.sizing import repartition_small_input
from mostrador.storage.datasets import create_overwrite_writer
from mostrador.storage.files import list_directory

ARCHIVES_DIR = "_paquetes"

_ARCHIVE_BYTES = 8 << 20


def write_archives(
    files: DataFrame, path: str, archive_bytes: int = _ARCHIVE_BYTES
) -> None:
    """Overwrite the archives in the raw directory ``path`` with ``files`` (columns ``archivo`` and ``contenido``)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finalize_archive(buffer: bytearray) -> pa.RecordBatch:
            # A tar archive ends with two zero blocks. The writer adds the last zero byte as its line separator.
            return pa.record_batch(
                {"value": [bytes(buffer) + bytes(2 * tarfile.BLOCKSIZE - 1)]}
            )

        buffer = bytearray()
        for batch in batches:
            for name, content in zip(*(column.to_pylist() for column in batch.columns)):
                header = tarfile.TarInfo(name)
                header.size = len(content)
                buffer += (
                    header.tobuf(encoding="utf-8")
                    + content
                    + bytes(-header.size % tarfile.BLOCKSIZE)
                )
                if len(buffer) >= archive_bytes:
                    yield finalize_archive(buffer)
                    buffer.clear()
        if buffer:
            yield finalize_archive(buffer)

    contents = repartition_small_input(
        files.fillna("").select("archivo", F.col("contenido").cast("binary"))
    )
    archives = contents.mapInArrow(pack, "value binary").select(
        F.col("value").cast("string")
    )
    create_overwrite_writer(archives).option("maxRecordsPerFile", 1).text(
        f"{path}/{ARCHIVES_DIR}", compression="gzip", lineSep="\0"
    )


def has_archives(spark: SparkSession, path: str) -> bool:
    """Return whether the raw directory ``path`` contains any archives."""
    return any(
        not name.startswith(("_", "."))
        for name in list_directory(spark, f"{path}/{ARCHIVES_DIR}")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame | None:
    """Read each archived file as ``archivo`` and ``contenido``, or return None if ``path`` has no archives.

    ``archive`` is the URI of the file's archive, and ``namesakes`` counts earlier files with the same name in that
    archive. A corrupt archive fails the read.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Skip empty files, which Spark writes when the first task has no rows.
        for row in (
            row for batch in batches for row in batch.to_pylist() if row["value"]
        ):
            files, name_counts = [], Counter()
            with tarfile.open(
                fileobj=io.BytesIO(row["value"]),
                mode="r:",
                encoding="utf-8",
                errors="replace",
            ) as tar:
                for member in filter(tarfile.TarInfo.isfile, tar):
                    name, content = (
                        member.pax_headers.get("path", member.name),
                        tar.extractfile(member).read(),
                    )
                    files.append(
                        dict(
                            archive=row["archive"],
                            archivo=name,
                            namesakes=name_counts[name],
                            contenido=content,
                        )
                    )
                    name_counts[name] += 1
                # tarfile treats a truncated or corrupt header as the end of the archive.
                if set(row["value"][tar.offset :]) != {0}:
                    raise tarfile.ReadError(f"{row['archive']} is damaged")
            if files:
                yield pa.RecordBatch.from_pylist(files)

    if not has_archives(spark, path):
        return None
    archives = spark.read.text(
        f"{path}/{ARCHIVES_DIR}/*", wholetext=True, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary")
    )
    unpacked = archives.mapInArrow(
        unpack, "archive string, archivo string, namesakes bigint, contenido binary"
    )
    return unpacked.withColumn("contenido", F.col("contenido").cast("string"))
