"""Parse customer reviews, the only explicit user ratings in the product dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.text import NON_SPACE, SPACE, tokens
from cartweave.operators import dump
from cartweave.operators.joins import join_lookup

_REVIEW_START_PATTERN = f"{NON_SPACE}++{SPACE}++customer:(?!{NON_SPACE})"

# The nine tokens of a well-formed review line.
_REVIEW_TOKENS = (
    "(?:19|[2-9][0-9])[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}",
    "customer:",
    f"{NON_SPACE}+",
    "rating:",
    "[1-5]",
    "votes:",
    "[0-9]{1,9}",
    "helpful:",
    "[0-9]{1,9}",
)
_VALID_REVIEW_PATTERN = "^" + f"{SPACE}+".join(_REVIEW_TOKENS) + r"\z"


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse every line whose second token is ``customer:``, and add its block's ASIN.

    ``problem`` is null for a valid review, and otherwise ``malformed`` or ``no_key``; only
    invalid lines keep their raw ``text``.
    """
    block_lines = dump.assign_blocks(
        dump.filter_lines_by_prefix(lines, [dump.KEY_LABEL, _REVIEW_START_PATTERN])
    )
    text = F.col("text")
    block_asins = dump.assemble_blocks(
        block_lines.filter(text.startswith(dump.KEY_LABEL))
    )
    reviews = block_lines.filter(text.rlike(f"^{_REVIEW_START_PATTERN}"))

    review_tokens = F.col("tokens")
    rejection_reason = F.when(F.isnull("review_date"), "malformed").when(
        F.isnull("asin"), "no_key"
    )
    return (
        join_lookup(
            reviews, block_asins.select(*dump.BLOCK_KEY, "asin"), dump.BLOCK_KEY, "left"
        )
        .withColumn("tokens", F.when(text.rlike(_VALID_REVIEW_PATTERN), tokens(text)))
        .select(
            "file_name",
            "line_no",
            "asin",
            review_tokens[0].try_cast("date").alias("review_date"),
            review_tokens[2].alias("customer_code"),
            review_tokens[4].cast("int").alias("stars"),
            review_tokens[6].cast("int").alias("votes"),
            review_tokens[8].cast("int").alias("helpful"),
            "text",
        )
        .withColumn("problem", rejection_reason)
        .withColumn("text", F.when(F.isnotnull("problem"), text))
    )


def filter_valid_reviews(parsed_reviews: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_review_lines` that are well-formed and have an ASIN."""
    return parsed_reviews.filter(F.isnull("problem")).drop("problem", "text")


def rejected_reviews(parsed_reviews: DataFrame) -> DataFrame:
    """Return the rows from :func:`parse_review_lines` to quarantine, with the reason and raw text."""
    return parsed_reviews.filter(F.isnotnull("problem")).select(
        "file_name", "line_no", "problem", "text"
    )


def get_latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``(customer_code, asin, rating)`` from the latest review per customer and product."""
    latest_stars = F.max_by("stars", F.struct("review_date", "file_name", "line_no"))
    return reviews.groupBy("customer_code", "asin").agg(
        latest_stars.cast("double").alias("rating")
    )
