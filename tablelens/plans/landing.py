"""Jobs over landed contact files: typed import, quarantine, file ids and delimited export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_positions
from ..session import checkpointed, workspace
from ..sources import landed
from ..sources.delimited import read_delimited, write_delimited
from ..sources.store import new_version, publish
from ..sources.tables import read_table


def contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_lines")


def import_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge landed lines once and return (typed rows, quarantined lines, per-file summary)."""
    classified = checkpointed(landed.classify_lines(lines))
    return landed.typed_rows(classified), landed.rejected_lines(classified), landed.file_summary(classified)


def contact_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the landed contact lines, quarantine malformed ones and publish the contact table."""
    typed, rejected, summary = import_lines(contact_lines(spark, data_dir))
    publish(rejected, "contact_lines_quarantine", source=data_dir)
    publish(summary, "contact_lines_summary", partitions=1, source=data_dir)
    return publish(typed, "contacts_imported", source=data_dir)


def contact_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line that fails validation, with its reason; writes the per-file summary too."""
    _, rejected, summary = import_lines(contact_lines(spark, data_dir))
    publish(summary, "contact_lines_summary", partitions=1, source=data_dir)
    return publish(rejected, "contact_lines_quarantine", source=data_dir)


def number_data_lines(lines: DataFrame) -> DataFrame:
    """Give every line but each file's first an id 1..N in (file_name, line_no) order."""
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line")
    order = [F.col("file_name").asc(), F.col("line_no").asc()]
    return global_positions(data, order, "id").select("id", "file_name", "line_no", "line")


def contact_csv_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the data lines of the landed files in file order and write them with a leading ID.

    The written files start with ``ID;`` and the first file's header, then hold one
    ``<id>;<line>`` line per numbered line, in id order.
    """
    lines = contact_lines(spark, data_dir)
    numbered = publish(number_data_lines(lines), "contact_lines_numbered", source=data_dir)
    # one line: the header of the first file in name order
    first = lines.where(F.col("line_no") == 1).orderBy("file_name").select("line").limit(1).collect()
    header = first[0]["line"] if first else ""
    if header.startswith(landed.BOM):
        header = header[1:]
    write_numbered(numbered, header, new_version(workspace(spark, "exports", "contact_lines_with_ids")))
    return numbered


def write_numbered(numbered: DataFrame, header: str, path: str) -> None:
    """Write ``ID;<header>`` and then ``<id>;<line>`` for each numbered line, in id order, byte for byte."""
    title = numbered.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("id"), F.lit(f"ID;{header}").alias("value"))
    lines = numbered.select("id", F.concat(F.col("id").cast("string"), F.lit(";"), F.col("line")).alias("value"))
    title.unionByName(lines).orderBy("id").select("value").write.mode("overwrite").text(path)


def contact_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contact table as semicolon-delimited files with a header and read it back."""
    df = read_table(spark, data_dir, "bank_contacts")
    path = new_version(workspace(spark, "exports", "bank_contacts_csv"))
    write_delimited(df, path)
    return read_delimited(spark, path, df.schema)
