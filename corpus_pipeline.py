"""From raw documents to packed training tokens: `python corpus_pipeline.py SOURCE OUTPUT`."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import stages
from holdfast.llm.corpus import read_corpus
from holdfast.session import build_session
from holdfast.sources.scratch import resolve_output_workspace

STAGES = [
    ("language_id", stages.drop_unidentified),
    ("near_duplicates", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the source `documents` table and return the packed output.

    Each stage's output is published as Parquet under the stage name, in `output_dir` (the scratch folder by default),
    and read back by the next stage.
    """
    workspace = resolve_output_workspace(spark, output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace.publish(name) as folder:
            docs = folder.write_table("rows", stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder in which each stage's result is published"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
