"""Impute missing categories using naive Bayes on product name tokens and brand.

The model is a table of counts per term and category and is applied with a join, so neither the
vocabulary nor the set of categories has to fit on one machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import words
from tillbook.operators.skew import LookupTable
from tillbook.session import truncate_lineage

# Dirichlet smoothing: add this many pseudo-counts from the global term distribution to each category. A rare,
# misspelled category then stays close to that distribution and can't rank first based on a single product.
SMOOTHING_WORDS = 500

_DESCRIPTION_COLUMNS = ["name", "brand"]


def impute_categories(transactions: DataFrame) -> DataFrame:
    """Return a `predicted_category` and its probability as `confidence` for each transaction with a null category.

    Descriptions with no known terms fall back to the most frequent category.
    """
    normalized = transactions.selectExpr(
        "transaction_id",
        "product_id",
        "product_category AS category",
        "lower(coalesce(product_name, '')) AS name",
        "lower(trim(coalesce(product_brand, ''))) AS brand",
    )
    descriptions = truncate_lineage(
        normalized.groupBy(*_DESCRIPTION_COLUMNS, "category").agg(
            F.count("*").alias("n")
        )
    )
    terms = F.array_append(
        words("name"), F.expr("if(brand = '', NULL, concat('brand:', brand))")
    )
    descriptions = descriptions.withColumn("terms", F.array_compact(terms))
    labelled = descriptions.filter("category IS NOT NULL")

    categories = LookupTable(
        labelled.groupBy("category").agg(
            F.expr("sum(n) AS n_rows"), F.expr("sum(n * size(terms)) AS n_terms")
        ),
        ["category"],
    )
    global_stats = categories.table.selectExpr(
        "max(struct(n_rows, category)).category AS commonest",
        "max(n_rows) / sum(n_rows) AS share",
        "coalesce(sum(n_terms), 0) AS n_terms",
    ).first()

    scores = _log_posteriors(
        descriptions.filter("category IS NULL"),
        labelled,
        categories,
        global_stats.n_terms,
    )
    predictions = (
        scores.withColumn(
            "best", F.max("score").over(Window.partitionBy(*_DESCRIPTION_COLUMNS))
        )
        .groupBy(*_DESCRIPTION_COLUMNS)
        .agg(
            F.expr("max(struct(score, category)).category AS predicted"),
            F.expr("1 / sum(exp(score - best)) AS posterior"),
        )
    )
    return (
        LookupTable(predictions, _DESCRIPTION_COLUMNS)
        .join_to(normalized.filter("category IS NULL"), "left")
        .select(
            "transaction_id",
            "product_id",
            F.coalesce("predicted", F.lit(global_stats.commonest)).alias(
                "predicted_category"
            ),
            F.coalesce("posterior", F.lit(global_stats.share)).alias("confidence"),
        )
    )


def _log_posteriors(
    unlabelled: DataFrame,
    labelled: DataFrame,
    categories: LookupTable,
    total_terms: int,
) -> DataFrame:
    """Compute the unnormalized log posterior of each category that shares a term with a description."""
    term_weights = (
        labelled.selectExpr("category", "n", "explode(terms) AS term")
        .groupBy("term", "category")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("term")))
        .selectExpr(
            "term",
            "category",
            f"log1p(share * {total_terms} / {SMOOTHING_WORDS}) AS evidence",
        )
    )
    summed_weights = (
        LookupTable(term_weights, ["term"])
        .join_to(
            unlabelled.selectExpr(
                *_DESCRIPTION_COLUMNS, "size(terms) AS length", "explode(terms) AS term"
            )
        )
        .groupBy(*_DESCRIPTION_COLUMNS, "length", "category")
        .agg(F.sum("evidence").alias("evidence"))
    )
    return categories.join_to(summed_weights).selectExpr(
        *_DESCRIPTION_COLUMNS,
        "category",
        f"ln(n_rows) + evidence - length * log1p(n_terms / {SMOOTHING_WORDS}) AS score",
    )
