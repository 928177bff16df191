"""CSV at the edges: strict typed reads, inferred reads and replacing writes.

A typed read validates every field of every line before anything else reads
the data: the whole-width scan is written to Parquet once and every consumer
reads that copy.  Reading the CSV directly with a narrow projection would
only check the columns that projection needs, so different consumers could
see different rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climstar.functions.text import replace_invalid_utf8
from climstar.session import COMPRESSION, fresh_work_dir

CORRUPT = "_corrupt_record"
ROWS_OF_A_FILE = 2_000_000


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   staging_path: str | None = None) -> DataFrame:
    """Read headed CSV binding fields by position to ``schema``.

    A line with an unparsable value or the wrong number of fields is dropped;
    an empty field is NULL and the line stays.  The validated rows are written
    as Parquet (to ``staging_path``, or a fresh folder below the checkpoint
    root) and read back, so the check runs at full width exactly once and
    every consumer sees the same rows, whatever columns it reads.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with_corrupt = StructType(list(schema.fields) + [
        StructType.fromDDL(f"{CORRUPT} string").fields[0]])
    raw = (spark.read.schema(with_corrupt)
           .option("header", "true")
           .option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("enforceSchema", "true")
           .csv(path))
    # The corrupt-record column is read together with every data column
    # here, in the one full-width pass that the staging write performs.
    valid = raw.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    staging_path = staging_path or f"{fresh_work_dir(spark, 'csv_typed')}/validated"
    valid.write.mode("overwrite").parquet(staging_path, compression=COMPRESSION)
    return spark.read.parquet(staging_path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV with names from the header and types inferred from the data."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed, comma-separated files, compressed with gzip.

    A compressed file is read by a single task, so a partition with many rows
    gives several files.
    """
    (df.write.mode("overwrite").option("header", "true").option("compression", "gzip")
     .option("maxRecordsPerFile", ROWS_OF_A_FILE).csv(path))


# Form of staged tables.  Every field is quoted, so commas, quotes, line breaks
# and outer blanks survive, and NULL has a mark of its own beside empty text.
STAGED_NULL = "\\N"
STAGED_FORMAT = {"header": "true", "quote": '"', "escape": '"', "nullValue": STAGED_NULL,
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def stage_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed text files that :func:`read_staged` reads without loss.

    Text that starts with a backslash gets a second one, so that none can be
    mistaken for the NULL mark.
    """
    fields = []
    for name, kind in df.dtypes:
        c = F.col(name)
        if kind == "string":
            c = F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)
        fields.append(c.cast("string").alias(name))
    (df.select(*fields).write.mode("overwrite").options(**STAGED_FORMAT)
     .option("quoteAll", "true").option("emptyValue", "").option("compression", "gzip").csv(path))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read staged text files; every column is text, named by the header.

    Bytes that are not valid UTF-8 become question marks.  The files are read
    as single-byte text first, which keeps the original bytes for that check.
    """
    raw = (spark.read.options(**STAGED_FORMAT).option("multiLine", "true")
           .option("encoding", "ISO-8859-1").csv(path))

    def decoded(c: Column) -> Column:
        # Text of ASCII characters alone is the same in both encodings, which its lengths tell.
        return F.when(F.octet_length(c) == F.char_length(c), c).otherwise(
            replace_invalid_utf8(F.encode(c, "ISO-8859-1").cast("string")))

    def unmarked(c: Column) -> Column:
        return F.when(c.startswith("\\"), F.substring(c, F.lit(2), F.length(c))).otherwise(c)

    # Two steps, so that a field is decoded once and not for each use of its text.
    for step in (decoded, unmarked):
        raw = raw.select(*[step(F.col(f"`{name}`")).alias(name) for name in raw.columns])
    return raw
