"""Tab-separated text files, the exchange format of the batch jobs.

Every file line is ``key<TAB>value``. Edge files hold ``src<TAB>dst``, graph
files ``title<TAB>rank]]|L1|L2``, rank files ``title<TAB>rank`` and index files
``term<TAB>T1##T2##``. Lines are written with Spark's text writer, which, unlike
the CSV writer, neither quotes nor trims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.kv import key_of, rest_of
from linkrank.session import work_dir


def scan_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, dump_file, value``: a raw text dump (file, folder or glob), one line per row.

    Every line is kept, so the quarantine jobs can report the ones that are
    not pages. ``line_id`` grows with file and position and is unique."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.input_file_name().alias("dump_file"), "value"
    )


def scan_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, dump_file, line_no, value``: the lines of a text dump, numbered in each file from 1.

    ``dump_file`` is the file's path below ``path``, or the value of its folder where folders are
    named ``dump_file=...``. Empty lines are left out but counted. ``line_id`` ascends with file
    and line. Large files are read in parts; a line's number is its place in its part after
    the lines of the earlier parts, which takes one small row a part to know."""
    work_dir(spark)
    lines = spark.read.text(path)
    if "dump_file" in lines.columns:  # read again, so that a name like a number or date stays as it is
        lines = spark.read.schema("value string, dump_file string").text(path)
        name = F.col("dump_file")
    else:
        name = F.regexp_replace("_metadata.file_path", rf"\A.*?\Q{path.strip('/')}\E/", "")
    lines = lines.select(name.alias("dump_file"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    lines = lines.withColumn("at", F.monotonically_increasing_id()).checkpoint()
    place = ["dump_file", "file", "start"]
    parts = lines.groupBy(*place).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = lambda window: F.coalesce(F.sum("lines").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumns({"in_file": before(Window.partitionBy("dump_file").orderBy("file", "start")), "in_all": before(Window.orderBy(*place))})
    found = lines.join(parts, place).withColumn("n", F.col("at") - F.col("first") + 1)
    found = found.select((F.col("in_all") + F.col("n")).alias("line_id"), "dump_file", (F.col("in_file") + F.col("n")).alias("line_no"), "value")
    return found.where("value != ''")


def scan_saved_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, run_dir, value``: the text files an earlier job wrote to ``path``.

    ``line_id`` is unique. Files come in no set order, so where a key stands on
    several lines, which of them counts as the latest is arbitrary; the jobs of
    this library write each key once."""
    folder = F.regexp_extract(F.input_file_name(), r"\A(.*)/", 1)
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), folder.alias("run_dir"), "value")


def scan_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read part files as ``key, value``, split at the first tab."""
    return split_kv(spark.read.text(path))


def split_kv(lines: DataFrame, column: str = "value") -> DataFrame:
    """Replace a text column with ``key`` (before the first tab, or all of it)
    and ``value`` (after it, further tabs kept; empty when there is no tab)."""
    text = F.col(column)
    others = [c for c in lines.columns if c != column]
    return lines.select(*others, key_of(text).alias("key"), rest_of(text).alias("value"))


def write_text_lines(lines: DataFrame, path: str, line: str = "line") -> None:
    """Replace ``path`` with text files holding one ``line`` per row."""
    lines.select(F.col(line).alias("value")).write.mode("overwrite").text(path)
