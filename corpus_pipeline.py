"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory and ``docs`` is the full output
of the previous stage. All stages but the last preserve the input columns. See each stage's operator for how it handles
nulls, empty or long texts, ties and duplicates. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from starwake.llm.decontamination import drop_contaminated
from starwake.llm.jaccard_join import drop_near_duplicates
from starwake.llm.language_id import fit_language_model, filter_by_language_score
from starwake.llm.line_dedup import remove_repeated_runs_and_drop_emptied
from starwake.llm.packing import pack_documents
from starwake.llm.queries import load_training_tokenizer
from starwake.session import temporary_tables
from starwake.sources.dataset import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that clearly match none of its languages.

    Texts that are null, empty or have no letters are dropped. Only the text is scored, so a null ``lang`` is allowed.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first; drop documents left blank and recompute ``n_chars``."""
    return remove_repeated_runs_and_drop_emptied(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each segment with its token ids and their checksum."""
    return pack_documents(docs, load_training_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Intermediate results are checkpointed as Parquet in the shared directory, so losing an executor only affects the
    current stage. These temporary tables are deleted once the tokens are materialized.
    """
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
