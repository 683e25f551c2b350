"""Build training sequences from raw documents: filter, strip boilerplate, deduplicate, redact and pack.

Each stage takes a SparkSession, the previous stage's output and the input directory. Every stage
except the last preserves the ``documents`` schema; see ``keepline.llm.stages``.
"""

from pyspark.sql import DataFrame, SparkSession

from keepline.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good),
    ("line_dedup", stages.strip_boilerplate),
    ("near_dedup", stages.keep_one_per_class),
    ("pii", stages.redact),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
