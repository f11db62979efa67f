"""Downloaded packages: a gzip tar archive and its CSV file list, both as bytes in one row.

A package counts only as a whole.  If its archive or its list can't be read to the end, it gives
no rows and its failure is reported; all other packages are unaffected.  Archives are streamed,
and members leave a task in batches of bounded size, so no archive is held unpacked.
"""

from __future__ import annotations

import csv
import gzip
import io
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialize

#: bytes of file content after which a batch is passed on
BATCH_BYTES = 32 << 20
#: name of the file-list column that holds the licence
LICENSE_COLUMN = "License"

_ROWS = pa.schema([("package_id", pa.int64()), ("part", pa.string()), ("position", pa.int64()), ("member", pa.string()),
                   ("content", pa.binary()), ("accession_id", pa.string()), ("license", pa.string()),
                   ("retracted", pa.string())])
_ROWS_DDL = ("package_id long, part string, position long, member string, content binary, accession_id string, "
             "license string, retracted string")


class _Header(tarfile.TarInfo):
    """A tar header whose damage is an error also after the first file, not the end of the archive."""

    @classmethod
    def frombuf(cls, buf, encoding, errors):
        try:
            return super().frombuf(buf, encoding, errors)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as error:
            raise tarfile.ReadError(str(error)) from None


def archive_members(archive: bytes) -> Iterator[tuple[int, str, bytes]]:
    """Position, path and content of each regular file of a gzip tar; raises if any part is damaged."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as unzipped:
        with tarfile.open(fileobj=unzipped, mode="r|", tarinfo=_Header) as tar:
            for position, entry in enumerate(tar):
                if entry.isreg():
                    content = tar.extractfile(entry).read()
                    if len(content) != entry.size:
                        raise tarfile.ReadError(f"{entry.name} is cut off")
                    yield position, entry.name, content
        while unzipped.read(1 << 20):  # the checksum comes last
            pass


def list_lines(listing: bytes) -> Iterator[tuple[int, str, str | None, str | None, str | None]]:
    """Number, path, accession, licence and retraction of each line of a file list.

    The path is the first cell; the others are found by the header.  Needs a licence column.
    """
    records = (r for r in csv.reader(io.StringIO(listing.decode("utf-8-sig"), newline=""), strict=True) if r)
    header = next(records, [])
    if LICENSE_COLUMN not in header:
        raise ValueError(f"the file list has no column {LICENSE_COLUMN}")
    places = [header.index(name) if name in header else len(header) for name in ("AccessionID", LICENSE_COLUMN, "Retracted")]
    for number, record in enumerate(records):
        yield number, record[0], *(record[p] if p < len(record) else None for p in places)


def _package_rows(package_id: int, archive: bytes | None, listing: bytes | None) -> Iterator[tuple]:
    """Members, list lines and, if anything can't be read, the failure of one package."""
    part = "list"
    try:
        for number, path, accession, licence, retracted in list_lines(listing or b""):
            yield package_id, part, number, path, None, accession, licence, retracted
        part = "archive"
        for position, path, content in archive_members(archive or b""):
            yield package_id, "member", position, path, content, None, None, None
    except (OSError, EOFError, zlib.error, tarfile.TarError, ValueError, csv.Error) as error:
        yield package_id, "failed", None, part, str(error).encode(), None, None, None


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ROWS.types)], schema=_ROWS)

    rows, held = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            for row in _package_rows(*(column[i].as_py() for column in batch.columns)):
                rows.append(row)
                held += 200 + len(row[4] or b"")
                if held >= BATCH_BYTES:
                    yield flush(rows)
                    rows, held = [], 0
    if rows:
        yield flush(rows)


def unpack_packages(packages: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(lines, members, failures)`` of ``packages`` (``package_id, archive_bytes, list_bytes``).

    * lines: ``package_id, seq, article_file, accession_id, license, retracted``;
    * members: ``package_id, position, member, content``;
    * failures: ``package_id, part, reason`` of each package that can't be read; ``part`` is
      ``archive`` or ``list``.  Such packages have no lines or members.

    Packages are unpacked once, into ``scratch``.
    """
    wanted = packages.select("package_id", "archive_bytes", "list_bytes")
    # packages are few and large, so each is dealt to a task of its own as far as there are partitions
    spread = max(1, wanted.select("package_id").count())
    rows = materialize(wanted.repartition(min(spread, 10_000), "package_id").mapInArrow(_unpack, _ROWS_DDL), scratch)
    failures = rows.where("part = 'failed'").select(
        "package_id", F.col("member").alias("part"), F.col("content").cast("string").alias("reason"))
    whole = rows.join(failures.select("package_id").distinct(), "package_id", "left_anti")
    lines = whole.where("part = 'list'").select("package_id", F.col("position").alias("seq"), F.col("member").alias("article_file"),
                                                "accession_id", "license", "retracted")
    members = whole.where("part = 'member'").select("package_id", "position", "member", "content")
    return lines, members, failures
