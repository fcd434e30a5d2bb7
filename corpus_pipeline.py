"""Convert raw documents to training tokens: three filters, secret redaction, and BPE tokenization.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
the input columns. Null, empty, long and duplicate rows are handled as documented by each stage's operator, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, when

from fundtrail.llm import bpe
from fundtrail.llm.decontamination import find_contamination
from fundtrail.llm.frames import text_of, with_row_struct
from fundtrail.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from fundtrail.llm.queries import load_default_vocabulary, read_training_labels
from fundtrail.llm.secret_scan import redact_secrets
from fundtrail.llm.toxicity import fit_toxicity, score_toxicity
from fundtrail.sources.tables import read_table
from fundtrail.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Null and empty texts are kept."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return (
        score_toxicity(with_row_struct(docs), model)
        .filter(~col("is_toxic"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster linked by 80% similarity of 5-word shingles.

    Rows that share an id are reduced to one. Documents with no words or a null id are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with `benchmark` passages reaches 5%. Null and empty texts are kept."""
    flagged_df = find_contamination(
        with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for modified texts. No documents are dropped."""
    redacted_text = col("redacted_text")
    row = col("row")
    redacted_row = row.withField("text", redacted_text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(size("secrets") > 0, redacted_row).otherwise(row)
    return redact_secrets(with_row_struct(docs)).select(inline(array(output_row)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and `round_trips` (whether decoding restores the original text).

    Null text is treated as empty and produces no tokens.
    """
    decoded_df = bpe.round_trip(
        docs.select("doc_id", "text"), load_default_vocabulary()
    )
    return decoded_df.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        (col("decoded_text") == text_of()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
