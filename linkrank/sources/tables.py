"""Readers for the Parquet tables of one dump folder.

A folder holds one ``<name>.parquet`` per table. Readers return the table
lazily; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.text import scan_saved_lines

DUMP_LINES = "dump_lines"
EDGE_LINES = "edge_lines"
GRAPH_LINES = "graph_lines"
RANK_LINES = "rank_lines"
INDEX_LINES = "index_lines"
SEARCH_REQUESTS = "search_requests"
TABLE_CHANGES = "table_changes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


#: Session setting: deal the raw dump out to so many tasks before parsing it. Unset, it is parsed as it is read.
INPUT_PARTITIONS = "spark.linkrank.inputPartitions"


def spread_input(frame: DataFrame) -> DataFrame:
    """Deal rows out to as many tasks as ``spark.linkrank.inputPartitions`` says, if it is set.

    Worth its shuffle for a small dump stored in a few large row groups, which
    a few tasks would otherwise parse. Leave it unset for a large one."""
    partitions = frame.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return frame.repartition(int(partitions)) if partitions else frame


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, dump_file, line_no, fetched_at, value``: one raw page line per row."""
    return spread_input(read_table(spark, folder, DUMP_LINES))


def saved_lines(spark: SparkSession, folder: str, name: str, text_dir: str | None) -> DataFrame:
    """Lines of a table of saved text files, or of the text files in ``text_dir`` where it is given."""
    return scan_saved_lines(spark, text_dir) if text_dir else read_table(spark, folder, name)


def edge_lines(spark: SparkSession, folder: str, text_dir: str | None = None) -> DataFrame:
    """Lines of saved edge files."""
    return saved_lines(spark, folder, EDGE_LINES, text_dir)


def graph_lines(spark: SparkSession, folder: str, text_dir: str | None = None) -> DataFrame:
    """Lines of saved graph files."""
    return saved_lines(spark, folder, GRAPH_LINES, text_dir)


def rank_lines(spark: SparkSession, folder: str, text_dir: str | None = None) -> DataFrame:
    """Lines of saved rank files."""
    return saved_lines(spark, folder, RANK_LINES, text_dir)


def index_lines(spark: SparkSession, folder: str, text_dir: str | None = None) -> DataFrame:
    """Lines of saved index files."""
    return saved_lines(spark, folder, INDEX_LINES, text_dir)


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Logged search requests."""
    return read_table(spark, folder, SEARCH_REQUESTS)


def table_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Logged puts and deletes against the keyed tables."""
    return read_table(spark, folder, TABLE_CHANGES)
