"""Records of quoted CSV files, with each file read by many tasks.

A quoted field may hold line breaks, so a line is not always a record. Spark
splits text files into blocks of lines. A block begins inside a quoted field
when the blocks before it hold an odd number of quotes (a quote inside a field
is doubled, which changes nothing). Knowing that, each task puts its lines
together to records by itself; only records that cross blocks are joined after.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECE = "file string, block bigint, header boolean, starts boolean, ends boolean, record string"


def _pieces(crossing: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Records from the ordered lines of blocks: either those within one block,
    or the pieces of those that cross blocks."""
    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, lines, quoted, starts, header, out = None, [], False, True, False, []

        def piece(ends: bool) -> None:
            if crossing != (starts and ends):
                out.append((*place, header, starts, ends, "\n".join(lines)))

        def taken() -> pd.DataFrame:
            return pd.DataFrame(out, columns=["file", "block", "header", "starts", "ends", "record"])

        for batch in batches:
            for file, block, inside, line in zip(batch["file"], batch["block"], batch["inside"], batch["value"]):
                if (file, block) != place:
                    if lines:
                        piece(ends=False)
                    place, lines, quoted, starts, header = (file, block), [], inside, not inside, block == 0
                lines.append(line)
                quoted ^= line.count('"') % 2 == 1
                if not quoted:
                    piece(ends=True)
                    lines, starts, header = [], True, False
            yield taken()
            out = []
        if lines:
            piece(ends=False)
        yield taken()
    return assemble


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row (record) per record of the files, without their header and blank
    lines. Quotes inside fields are doubled; lines end with LF or CRLF."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = lines.groupBy("file", "block").agg(
        F.sum(F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = quotes.select("file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    # One short row per block of some 100 MB, so the table stays small; a broadcast join keeps the order of lines.
    placed = lines.join(F.broadcast(begins), ["file", "block"])
    within = placed.mapInPandas(_pieces(crossing=False), PIECE).where(~F.col("header")).select("record")
    in_order = Window.partitionBy("file").orderBy("block", "starts")
    crossing = (placed.mapInPandas(_pieces(crossing=True), PIECE)
                .withColumn("number", F.sum(F.col("starts").cast("int")).over(in_order))
                .groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces"), F.max("header").alias("header"))
                .where(~F.col("header"))
                .select(F.array_join("pieces.record", "\n").alias("record")))
    record = F.regexp_replace("record", "\r$", "")
    return within.unionByName(crossing).select(record.alias("record")).where(F.col("record") != "")
