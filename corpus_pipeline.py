"""Preprocessing pipeline that turns raw documents into token IDs for language model training.

Each stage takes the Spark session, the previous stage's output and the source directory. Every stage except the
last returns a subset of its input rows and preserves the schema, regardless of column names. Null text is treated
as an empty string, rows with a null ``doc_id`` are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantmill.llm.bpe import encode_and_decode
from grantmill.llm.corpus import read_table, select_texts, workspace
from grantmill.llm.decontamination import drop_contaminated
from grantmill.llm.exact_dedup import drop_exact_duplicates
from grantmill.llm.jaccard_join import drop_near_duplicates
from grantmill.llm.language_id import drop_unidentified, train_language_model
from grantmill.llm.queries import load_word_codec
from grantmill.sources.scratch import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on rows with a ``lang`` label and drop texts with no letters or no language match.

    Filtering depends only on the text, so unlabeled rows can be kept and duplicate rows get the same outcome.
    Raises ``ValueError`` if any text has letters but there is no labeled training data, as all rows would be dropped.
    """
    model = train_language_model(docs)
    if (
        not model.automata
        and not select_texts(docs).where(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError("no text has a lang to learn from")
    return drop_unidentified(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the longest, then the first."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each connected component of texts with shingle Jaccard similarity >= 0.75.

    Identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the source directory's ``benchmark`` table.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``packed_ids`` and SHA-256 hashes of the IDs and decoded text for each row."""
    hash_exprs = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encode_and_decode(docs, load_word_codec()).selectExpr(
        "doc_id", "n_tokens", "packed_ids", *hash_exprs
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs: list[DataFrame] = []
    for _, stage in STAGES:
        with workspace(spark) as materialize_result:
            docs = materialize_result(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
