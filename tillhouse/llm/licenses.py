"""Detect licenses by the digest of their normalized text, using only built-in Spark functions.

Copies of a license differ in case, layout, comment markers, copyright lines and spelling, none of which changes its
terms. Normalization removes only those differences, so matching is exact: a single changed word prevents a match.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import let
from tillhouse.llm.license_texts import iter_license_texts
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

# Maps spelling variants from the SPDX matching guidelines to a canonical form. Both are stems without spaces.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

SCOPES = ("text", "paragraph", "line")

_COPYRIGHT_LINE_PATTERN = r"(?m)^[^\p{L}\p{N}\n]{0,40}?(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|\(c\)[ \t]*\d{4}|©).*"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"


def normalize_lines(text: Column | str) -> Column:
    """Lowercase the text, strip copyright lines, and keep only letters, digits and line feeds."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    stripped = F.replace(
        F.regexp_replace(lowercased, _COPYRIGHT_LINE_PATTERN, ""),
        F.lit(" & "),
        F.lit("and"),
    )
    return F.regexp_replace(
        F.replace(stripped, F.lit(" ")), _NON_ALPHANUMERIC_PATTERN, ""
    )


def _digest(normalized: Column) -> Column:
    """Return the SHA-256 of normalized text after removing line feeds and replacing spelling variants."""

    def replace_variant(acc: Column, pair: Column) -> Column:
        return F.when(
            acc.contains(pair[0]), F.replace(acc, pair[0], pair[1])
        ).otherwise(acc)

    pairs = F.expr(
        f"array({', '.join(f'array{pair}' for pair in EQUIVALENT_SPELLINGS.items())})"
    )
    return F.sha2(
        F.aggregate(pairs, F.replace(normalized, F.lit("\n")), replace_variant), 256
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license, text)`` rows for the common short licenses, standard headers and one-line notices."""
    return spark.createDataFrame(
        pa.table(
            list(map(list, zip(*iter_license_texts(), strict=True))),
            ["license", "text"],
        )
    )


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(license, text)`` rows from a directory with one ``<identifier>.txt`` per license (the SPDX layout)."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    return files.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("license", "text")


def license_digests(licenses: DataFrame) -> DataFrame:
    """Build the ``(digest, license)`` lookup table. If several licenses share a digest, keep the first by name."""
    digests = licenses.select(
        _digest(normalize_lines("text")).alias("digest"), "license"
    )
    deduplicated = digests.groupBy("digest").agg(F.min("license").alias("license"))
    return materialize(
        deduplicated.filter(F.col("digest") != _digest(F.lit(""))).repartition(1)
    )


def scan_licenses(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Match each row against :func:`license_digests` output and return ``(doc_id, digest, license, scope, licenses)``.

    The full text is looked up along with each whole paragraph and line, since a notice is usually embedded in a longer
    document. ``digest`` is the full-text digest. ``licenses`` lists all matches, sorted; ``license`` is the match
    with the widest ``scope``, with ties broken by name. If nothing matches (e.g. for null or empty text), ``licenses``
    is empty and ``license`` and ``scope`` are null. Duplicate rows are preserved. Other columns are ignored, and no
    text is shuffled.
    """

    def build_units(normalized: Column) -> Column:
        def hash_parts(parts: Column, scope: int) -> Column:
            return F.transform(
                parts,
                lambda part: F.struct(
                    F.lit(scope).alias("scope"), _digest(part).alias("unit")
                ),
            )

        parts = (
            F.array_except(F.split(normalized, separator), F.array(normalized))
            for separator in ("\n\n+", "\n")
        )
        return F.concat(
            *(
                hash_parts(texts, scope)
                for scope, texts in enumerate((F.array(normalized), *parts))
            )
        )

    doc_units = docs.select(
        "doc_id",
        F.explode(F.array(let(normalize_lines("text"), build_units))).alias("units"),
    )
    keyed = doc_units.selectExpr(
        "doc_id", "units[0].unit AS digest", "xxhash64(units) AS layout", "units"
    )
    units = keyed.select("doc_id", "digest", "layout", F.inline("units"))
    joined = lookup_join(
        units, digests.withColumnRenamed("digest", "unit"), "unit", "left"
    )
    candidates = joined.filter("scope = 0 OR license IS NOT NULL")
    match = F.when(F.col("license").isNotNull(), F.struct("scope", "license"))
    per_text = candidates.groupBy("doc_id", "digest", "layout").agg(
        F.min(match).alias("best"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.count_if(F.col("scope") == 0).alias("rows"),
    )
    per_row = per_text.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    scope = F.get(F.lit(list(SCOPES)), "best.scope").alias("scope")
    return per_row.select("doc_id", "digest", "best.license", scope, "licenses")
