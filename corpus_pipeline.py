"""Clean, deduplicate and tokenize the raw ``documents`` table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ordertrail.llm import stages
from ordertrail.llm.rows import read_table
from ordertrail.sources.scratch import RollingCheckpoint

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("line_dedup", stages.remove_common_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each stage on the previous stage's output and return the final DataFrame.

    Each result is checkpointed as Parquet in the shared checkpoint folder, so losing an executor
    never recomputes an earlier stage. A checkpoint is deleted once the next one is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark, "corpus")
    for _, transform in STAGES:
        docs = checkpoint.stage(transform(spark, docs, sf_dir))
    return docs
