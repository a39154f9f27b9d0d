"""License detection by matching digests of normalized text.

Documents and known license texts are normalized to the same canonical form, following the SPDX
matching guidelines: lowercase the text, strip copyright notices, standardize spelling variants, and
remove punctuation and whitespace. The digest of the full text is then hash-joined to the known
digests. Paragraph and line digests are joined too, to detect notices embedded in longer documents.
Matching is exact: a license that is only mentioned, or whose terms were modified, is not reported.

Uses only built-in DataFrame functions and never shuffles text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemill.functions.columns import null_to_empty
from issuemill.llm.frames import salted_join, stored
from issuemill.llm.license_texts import LONG_TEXT_DIGESTS, known_license_texts

# Words treated as equivalent in license matching, mapped to their canonical spelling.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Words that follow "copyright" in license terms, where it does not start a copyright notice.
_WORDS_AFTER_COPYRIGHT = (
    "act|and|are|disclaimer|doctrines|holders?|if|in|interest|is|laws?|licen[cs]e|notices?|of|on|"
    "or|owners?|ownership|permission|resulting|statement|the library|the software|to|treaty"
)
# Phrases that start license terms. They end the copyright holder's name, with or without a period.
_TERMS_START = (
    "all rights reserved|available under|distributed under|everyone is|licen[cs]ed|permission|"
    "redistribution|released under|spdx|this (?:file|library|program|project|software|source|work)"
)

# A notice starts with "copyright" plus a symbol or year, the copyright symbol alone, "(c)" plus a
# year, or "copyright" plus a name at the start of a line or sentence. A "(c)" list marker does not
# start a notice.
_NOTICE_START = (
    r"copyright[ \t:]*+(?:\(c\)|©|\d{4}|[\[<{](?:year|yyyy))|©|\(c\)[ \t]*+\d{4}"
    r"|(?:^|(?<=\.|licen[cs]e))[^\p{L}\p{N}\n]*+copyright[ \t]++"
    rf"(?!(?:{_WORDS_AFTER_COPYRIGHT})\b)\p{{L}}"
)
# A period ends the notice unless it follows an initial or title, or is followed by more holders.
_SENTENCE_END = r"(?<!\b\p{L}|\b[djms]r)\.[ \t]++(?![<(&\d]|and\b|et al|http|www)"
_COPYRIGHT_NOTICE = (
    rf"(?md)(?:{_NOTICE_START})(?:(?!{_SENTENCE_END}|\b(?:{_TERMS_START})\b).)*+"
    r"(?:[^\p{L}\p{N}\n]*+\n?[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_SPELLING_VARIANT = f"(?<![^ \\n])(?:{'|'.join(SPELLING_VARIANTS)})(?![^ \\n])"

# Each digest and its license IDs take about 100 bytes, so this caps the broadcast at about 20 MB.
MAX_BROADCAST_DIGESTS = 200_000


def _with_canonical_lines(df: DataFrame) -> DataFrame:
    """Normalize `text` to its canonical form, keeping newlines as the only separators."""
    spelling_map = F.create_map(
        *[F.lit(word) for pair in SPELLING_VARIANTS.items() for word in pair]
    )

    def replace_variant(text: Column, variant: Column) -> Column:
        word_pattern = F.format_string("(?<![^ \\n])%s(?![^ \\n])", variant)
        return F.regexp_replace(text, word_pattern, spelling_map[variant])

    text = F.col("text")
    has_copyright = (
        text.contains("copyright") | text.contains("©") | text.contains("(c)")
    )
    terms = F.when(
        has_copyright, F.regexp_replace(text, _COPYRIGHT_NOTICE, " ")
    ).otherwise(text)
    words = F.regexp_replace(
        F.replace(terms, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " "
    )
    variants = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_SPELLING_VARIANT), 0)
    )
    normalized = F.aggregate(variants, "text", replace_variant)
    lower_df = df.withColumn("text", F.lower(null_to_empty(text)))
    return lower_df.withColumn("text", words).withColumn(
        "text", F.replace(normalized, F.lit(" "))
    )


def _canonical_digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog: `license_id` with a `text`, or a `digest` for long licenses."""
    entries = [(license_id, text, None) for license_id, text in known_license_texts()]
    entries += [(license_id, None, digest) for license_id, digest in LONG_TEXT_DIGESTS]
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), ["license_id", "text", "digest"])
    )


def read_license_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from a directory with one file per license, e.g. `Apache-2.0.txt`."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(path, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def catalog_digests(catalog: DataFrame) -> DataFrame:
    """Return each entry's `license_id` and `digest`, computing missing digests from `text`."""
    precomputed = (
        F.col("digest") if "digest" in catalog.columns else F.lit(None).cast("string")
    )
    entries = _with_canonical_lines(
        catalog.select("license_id", "text", precomputed.alias("digest"))
    )
    digest = F.coalesce("digest", _canonical_digest(F.col("text")))
    return entries.select("license_id", digest.alias("digest"))


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Return `doc_id`, `canonical_sha256`, `whole_text_license` and `licenses` for each document.

    `whole_text_license` is set when the full text matches a known license; if several license IDs
    match, the smallest is used. `licenses` is a sorted array of all licenses that match the full
    text, a paragraph or a line.

    Texts are never truncated. Null text is treated as empty, and text without letters or digits
    never matches. Null IDs are preserved. Rows with the same ID and canonical text are
    deduplicated. Other columns are dropped, and empty input returns no rows. A catalog with more
    than `max_broadcast` digests uses a shuffle join, salted to handle skew from frequent lines.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    known_df = (
        catalog_digests(catalog)
        .groupBy("digest")
        .agg(F.collect_set("license_id").alias("ids"))
    )
    known_df = stored(known_df, "license-digests").filter(
        F.col("digest") != _canonical_digest(F.lit(""))
    )

    text = F.col("text")
    passages = F.concat(F.array(text), F.split(text, "\n\n+"), F.split(text, "\n"))
    doc_digests = _with_canonical_lines(docs.select("doc_id", "text")).select(
        "doc_id",
        F.transform(F.array_distinct(passages), _canonical_digest).alias("digests"),
    )
    passage_digests = doc_digests.withColumn(
        "canonical_sha256", F.col("digests")[0]
    ).select("doc_id", "canonical_sha256", F.explode_outer("digests").alias("digest"))
    if known_df.count() <= max_broadcast:
        joined_df = passage_digests.join(F.broadcast(known_df), "digest", "left")
    else:
        passage_digests = stored(passage_digests, "passage-digests")
        joined_df = salted_join(passage_digests, known_df, ["digest"], "doc_id", "left")

    license_id = F.col("license_id")
    is_whole_text = F.col("digest") == F.col("canonical_sha256")
    return (
        joined_df.withColumn("license_id", F.explode_outer("ids"))
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(F.when(is_whole_text, license_id)).alias("whole_text_license"),
            F.sort_array(F.collect_set(license_id)).alias("licenses"),
        )
    )
