"""Builders for small test corpora. All words, pages and benchmark items are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_DDL = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "node",
        "cell",
        "id",
        "size",
        "rate",
        "seed",
        "source_key",
        "score",
        "draw",
        "rank",
        "stays",
    ),
    *(
        "learn",
        "first_id",
        "payload_key",
        "n_rows",
        "copies",
        "found",
        "col",
        "_salt",
        "with.dot",
    ),
)

SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion ly wh sh".split(),
    "de": "sch ch en er ei ge ung keit ä ö ü ß tz pf lich".split(),
    "fr": "eau ou oi é è ê ç ment que eux ier elle le on an".split(),
    "es": "ción ñ ll rr os as ado í ó que ja ez ue mente do".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "z"]) + text[pos + 1 :]
    return text


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, duplicates, and a reused id."""
    rng = random.Random(7)
    duplicate_row = (900, generate_text(rng, 40), "en", "web")
    return [
        duplicate_row,
        duplicate_row,
        (900, generate_text(rng, 40), "en", "web"),
        (901, None, "en", "web"),
        (902, "", None, "books"),
        (903, " \t\r\n\x0b\x0c ", "de", None),
        (904, "One", "en", ""),
        (
            905,
            "ÄB Cd \x00 İ ǅ é 🌿 ²,  <|endoftext|> <|ENDOFTEXT|>!? 日本語 x\x1cy.",
            None,
            None,
        ),
        (906, generate_text(rng, 70_000), "en", "web"),
        (907, "12 345 ?!", "fr", "web"),
        (-908, "x" * 5000, "en", "books"),
        (None, generate_text(rng, 30, "fr"), "fr", "web"),
        (None, generate_text(rng, 30, "es"), "es", "books"),
        (None, None, None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCUMENT_DDL
) -> DataFrame:
    """Create a DataFrame from null-padded rows, adding columns that collide with the operators' internal names."""
    n_columns = ddl.count(",") + 1
    padded_rows = [(*row, *[None] * (n_columns - len(row))) for row in rows]
    df = spark.createDataFrame(spark.sparkContext.parallelize(padded_rows, 3), ddl)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def compute_component_ids(
    n_nodes: int, edges: list[tuple[int, int]], ids: list[int | None]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component, or None if there is none."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
