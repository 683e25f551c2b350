"""Schemas of the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from keepline.sources.files import Location
from keepline.sources.schemas import TableSpec
from keepline.sources.tables import read_table

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    optional=("lang", "source", "n_chars"),
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "toxic": "int"})
EMBEDDINGS = TableSpec(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def read_corpus_table(
    spark: SparkSession, input_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table from the input directory, selecting only its declared columns."""
    return read_table(Location(spark, input_dir), spec)
