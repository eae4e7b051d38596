"""Quality classifier that compares perplexity under a model trained on trusted text with per-language thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from gridframe.llm.frames import filter_by_ids, checkpoint_to_parquet
from gridframe.llm.kneser_ney import KneserNeyModel

_STEPS_PER_BIT = 1000


def classify_quality(
    documents_df: DataFrame,
    trusted_ids_df: DataFrame,
    order: int = 5,
    quantile: float = 0.9,
    tolerance: float = 1.8,
    max_repetition_ratio: float = 0.5,
    num_folds: int = 5,
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, per-byte ``perplexity``, ``max_perplexity`` and ``keep`` flag.

    Documents whose ``doc_id`` is in ``trusted_ids_df`` are split into ``num_folds`` folds by text hash, so duplicates
    land in the same fold. One fold is held out and a Kneser-Ney model is trained on the rest. A language's threshold,
    ``max_perplexity``, is ``tolerance`` times the ``quantile`` of its held-out perplexities; the quantile alone would
    reject a fixed fraction of good text. Null languages and those without held-out text fall back to the quantile
    over all languages. Repeated words have low perplexity, so a document is also rejected if its repetition ratio,
    ``echo``, exceeds ``max_repetition_ratio``. ``fluent`` is the result of the perplexity check and ``varied`` is the
    result of the repetition check. Texts are never truncated.

    Null or empty text has no perplexity and is rejected. Without any held-out text there is no perplexity threshold
    and all other text passes that check. Thresholds are inclusive. Every row is scored and returned, even with a null
    or duplicate ``doc_id``; ``text_hash`` (``xxhash64``) distinguishes such rows. Other columns are ignored.
    """

    def is_held_out(text_hash: Column) -> Column:
        return pmod(text_hash, lit(num_folds)) == 0

    trusted_ids_df = trusted_ids_df.select("doc_id")
    train_df = filter_by_ids(
        documents_df.select("doc_id", "text").filter(~is_held_out(xxhash64("text"))),
        trusted_ids_df,
        "doc_id",
    )
    keyed_df = documents_df.selectExpr(
        "struct(doc_id, lang, xxhash64(text) AS text_hash) AS key", "text"
    )
    raw_scores_df = KneserNeyModel.fit(train_df, order).score(keyed_df)
    scores_df = checkpoint_to_parquet(
        raw_scores_df.selectExpr(
            "key.*",
            "try_divide(bits, size) AS entropy",
            "try_divide(echoed, size) AS echo",
        )
    )

    held_out_df = scores_df.filter(
        is_held_out(col("text_hash")) & isnotnull("entropy")
    ).join(trusted_ids_df, "doc_id", "semi")
    lang_and_global_df = held_out_df.selectExpr(
        "explode(array_distinct(array(lang, NULL))) AS lang", "entropy"
    )
    # Quantize entropy to 0.001 bits so the exact percentile needs only a small histogram, regardless of row count.
    quantile_steps = percentile(ceil(col("entropy") * _STEPS_PER_BIT), quantile)
    quantiles_df = checkpoint_to_parquet(
        lang_and_global_df.groupBy("lang").agg(
            (quantile_steps / _STEPS_PER_BIT).alias("usual")
        )
    )
    global_quantile = quantiles_df.filter("lang IS NULL").agg(F.max("usual")).first()[0]
    return (
        scores_df.join(quantiles_df, "lang", "left")
        .withColumn("perplexity", F.pow(2, "entropy"))
        .withColumn(
            "max_perplexity",
            tolerance
            * F.pow(2, coalesce("usual", lit(global_quantile).cast("double"))),
        )
        .withColumn(
            "fluent",
            expr(
                "perplexity IS NOT NULL AND (perplexity > max_perplexity) IS NOT TRUE"
            ),
        )
        .withColumn("varied", expr(f"(echo > {max_repetition_ratio}) IS NOT TRUE"))
        .withColumn("keep", col("fluent") & col("varied"))
        .select(
            "doc_id",
            "lang",
            "perplexity",
            "max_perplexity",
            "echo",
            "keep",
            "fluent",
            "varied",
            "text_hash",
        )
    )
