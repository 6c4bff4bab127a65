"""Build a training mix from raw documents: filter, deduplicate, decontaminate, pseudonymise, mix.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. All
stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.masking import SECRET_CONFIG_KEY
from ordermill.llm.decontamination import drop_contaminated, measure_contamination
from ordermill.llm.frames import pack_columns, stored, unpack_columns
from ordermill.llm.mixing import mix_sources
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.quality_classifier import score_quality
from ordermill.llm.queries import train_quality_network, read_table
from ordermill.llm.surrogates import replace_personal_data


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    scored = score_quality(
        pack_columns(docs, text=F.col("text")), train_quality_network(docs, sf_dir)
    )
    return unpack_columns(scored.filter(F.col("predicted") == 1))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with the benchmark reaches 5%. Others are unchanged."""
    report = measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, report)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified documents."""
    packed = pack_columns(docs, text=F.col("text"), n_chars=F.col("n_chars"))
    packed = replace_personal_data(packed, spark.conf.get(SECRET_CONFIG_KEY, None))
    length = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return unpack_columns(packed.withColumn("n_chars", length), "text", "n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with its epoch and position."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymise),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
