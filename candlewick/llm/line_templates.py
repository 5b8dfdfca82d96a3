"""Drop boilerplate lines by the templates they follow, in SQL expressions alone.

This is the fixed-depth parse tree of log mining (He et al., "Drain", ICWS 2017), made independent of row order:

1. Tokens that hold a digit are masked. What is left of a line is its *form*.
2. The tree's first level is the token count and the next levels are the leading tokens. They lead to a *leaf*.
3. Within a leaf, each token's support at its position is counted. A form's weakly supported tokens are its variable
   fields, and replacing them with the mask gives its *template*.
4. The lines of templates that recur across documents are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from candlewick.llm.corpus import deduplicate_by_id, select_texts
from candlewick.operators.skew import broadcast_if_small, salted_join
from candlewick.runtime import checkpoint

MASK = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def find_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 3,
    similarity: float = 0.7,
) -> DataFrame:
    """The lines whose template occurs in at least ``min_documents`` documents: ``doc_id, line_number, template``.

    Lines end at line feeds and count from 0; tokens are parted by ASCII white space. The lines of a template have
    the same number of tokens and the same ``leading_tokens`` first ones, and at least the share ``similarity`` of
    their tokens is fixed or masked for its digits.
    """
    return _find_recurring_lines(
        select_texts(deduplicate_by_id(docs)), min_documents, leading_tokens, similarity
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 3,
    similarity: float = 0.7,
) -> DataFrame:
    """Give every document without its ``recurring_lines``: ``doc_id, text, n_lines, n_dropped``.

    No occurrence is spared, so remove copies of whole documents first. Blank lines always stay, and so do lines
    that repeat within too few documents, however often. A null text counts as empty, which is one blank line; texts
    and lines of any length are read whole. Documents are identified as in ``one_row_per_id``, other columns are
    ignored, and an empty table gives no rows.
    """
    docs = select_texts(deduplicate_by_id(docs))
    dropped = _find_recurring_lines(docs, min_documents, leading_tokens, similarity)
    dropped = dropped.groupBy("doc_id").agg(
        collect_list("line_number").alias("dropped")
    )
    marked = docs.join(dropped, "doc_id", "left").select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    kept = "transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number])"
    return marked.select(
        "doc_id",
        array_join(expr(kept), "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )


def _find_recurring_lines(
    docs: DataFrame, min_documents: int, leading_tokens: int, similarity: float
) -> DataFrame:
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
        )
    lines = docs.select(
        "doc_id", posexplode_outer(split("text", "\n")).alias("line_number", "line")
    )
    located = _tokenise_lines(lines.filter(col("line").rlike(r"\S"))).selectExpr(
        "doc_id",
        "line_number",
        f"xxhash64(size(tokens), slice(tokens, 1, {leading_tokens})) AS leaf",
        "xxhash64(tokens) AS form",
    )
    located = checkpoint(located)
    forms = checkpoint(_aggregate_candidate_forms(located, min_documents))
    examples = _tokenise_lines(
        lines.join(broadcast_if_small(forms.drop("count")), ["doc_id", "line_number"])
    )
    examples = checkpoint(examples.select("leaf", "form", "documents", "tokens"))
    templates = _extract_templates(examples, min_documents, similarity)

    matched = salted_join(
        located,
        templates,
        ["leaf", "form"],
        "inner",
        "doc_id, line_number",
        sizes=forms,
    )
    matched = checkpoint(matched.select("doc_id", "line_number", "template"))
    spread = matched.groupBy("template").agg(
        count_distinct("doc_id").alias("documents"), count("*").alias("count")
    )
    recurring = checkpoint(spread.filter(f"documents >= {min_documents}"))
    found = salted_join(
        matched, recurring, ["template"], "semi", "doc_id, line_number", sizes=recurring
    )
    return found.select("doc_id", "line_number", "template")


def _tokenise_lines(lines: DataFrame) -> DataFrame:
    line = col("line")
    masked = when(
        line.rlike("[0-9]"), regexp_replace(line, _TOKEN_WITH_DIGIT, MASK)
    ).otherwise(line)
    return lines.withColumn("tokens", regexp_extract_all(masked, lit(r"\S+"), 0))


def _aggregate_candidate_forms(located: DataFrame, min_documents: int) -> DataFrame:
    """Each form with its numbers of lines and documents and one example, unless its leaf is too thin to recur."""
    forms = located.groupBy("leaf", "form").agg(
        count("*").alias("count"),
        count_distinct("doc_id").alias("documents"),
        F.min("doc_id").alias("doc_id"),
        min_by("line_number", "doc_id").alias("line_number"),
    )
    leaves = checkpoint(
        located.groupBy("leaf").count().filter(f"count >= {min_documents}")
    )
    return salted_join(
        forms, leaves.select("leaf"), ["leaf"], "semi", "form", sizes=leaves
    )


def _extract_templates(
    forms: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """``leaf, form, template`` of the forms that have enough fixed tokens.

    A form's core is the share ``similarity`` of its tokens with the most support. All of these must recur. Any other
    token is a variable field unless it recurs too and has more than half the support of the weakest core token.
    """
    cells = forms.selectExpr(
        "leaf", "form", "documents", "posexplode(tokens) AS (position, token)"
    )
    cells = cells.selectExpr(
        "leaf",
        "form",
        "documents",
        "position",
        "xxhash64(leaf, position, token) AS cell",
    )
    support = cells.groupBy("cell").agg(
        F.sum("documents").alias("support"), count("*").alias("count")
    )
    support = checkpoint(support.filter(f"support >= {min_documents}"))
    supported = salted_join(
        cells, support.drop("count"), ["cell"], "inner", "form", sizes=support
    )
    ranked = supported.groupBy("leaf", "form").agg(
        sort_array(collect_list(struct("support", "position")), asc=False).alias(
            "ranked"
        )
    )
    cored = forms.join(ranked, ["leaf", "form"]).withColumn(
        "weakest",
        expr(
            f"get(ranked, CAST(ceil(size(tokens) * {similarity}BD) AS INT) - 1).support"
        ),
    )
    fixed = "filter(ranked, cell -> 2 * cell.support > weakest).position"
    placed = f"""concat(
        transform({fixed}, at -> struct(at, tokens[at] AS token)),
        transform(array_except(sequence(0, size(tokens) - 1), {fixed}), at -> struct(at, '{MASK}' AS token))
    )"""
    template = f"array_join(sort_array({placed}).token, ' ') AS template"
    return cored.filter("weakest IS NOT NULL").selectExpr("leaf", "form", template)
