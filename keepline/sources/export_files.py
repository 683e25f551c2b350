"""Read a directory of raw CSV exports into the table of numbered lines that the loaders expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.operators.ranking import RangePartitionedOrder
from keepline.sources.files import Location
from keepline.sources.schemas import CORE_INPUTS, EXPORT_LINES
from keepline.sources.scratch import materialize


def read_export_lines(folder: Location) -> DataFrame:
    """Read the lines of all ``<feed>*.csv`` files, where the feed is the name of an input table.

    Large files are read in splits. Line numbers are derived from the split's offset and the
    line's position within the split.
    """
    feeds = [spec.name for spec in CORE_INPUTS]
    text_df = folder.spark.read.text(
        folder.path, pathGlobFilter=f"{{{','.join(feeds)}}}*.csv"
    )
    lines_df = materialize(
        text_df.select(
            F.col("_metadata.file_name").alias("file_name", metadata={}),
            F.col("_metadata.file_block_start").alias("split_start", metadata={}),
            F.col("value").alias("line_text"),
        ).withColumn("place", F.monotonically_increasing_id())
    )
    numbered_df = RangePartitionedOrder(
        lines_df, ["split_start", "place"], ["file_name"]
    ).with_rank(lines_df, "line_no")
    feed = F.regexp_extract("file_name", f"^({'|'.join(feeds)})", 1)
    return numbered_df.withColumn("feed", feed).select(*EXPORT_LINES.columns)
