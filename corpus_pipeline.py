"""Pipeline that converts raw documents to training-ready token IDs. Part of ``starmart.llm``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import jobs, stages
from starmart.llm.steps import working_tables, written

STAGES = [
    ("quality", stages.drop_low_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with working_tables(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))
