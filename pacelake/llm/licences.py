"""Recognise licences by the digest of their canonical wording, with built-in functions only.

The entire text is looked up, and so is each entire paragraph and line, because a notice is usually
one part of a document. Nothing is matched in part: a changed word makes other terms, and no match.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    trim,
    when,
)

from pacelake.functions.columns import record
from pacelake.llm.corpus import (
    DOC_KEY_COLUMNS,
    attach,
    select_keyed_texts,
    text_or_empty,
)
from pacelake.llm.known_licences import FAMILIES, known_licences
from pacelake.workspace import stage

# Spellings that mean the same in a licence, with the one that stands for them; articles are dropped.
EQUIVALENT_SPELLINGS = {
    "a": "",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "no derivatives": "noderivatives",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "share alike": "sharealike",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "under the terms of": "under",
    "the": "",
    "whilst": "while",
    "wilful": "willful",
}

# Parts of words that normalising never creates. If every known text has one, texts without any need no digest.
LICENCE_KEYWORDS = ("licen", "under", "rights", "permi", "domain", "mozilla")

# A line that claims a copyright, up to any notice that follows on it. Wrapped prose may start with the word, too.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:©|\(c\) *+[0-9]|copyright:? *+(?:©|\(c\)|[0-9\[<{]))"
    r".*?(?:(?=\b(?:licen[cs]ed|released|distributed) under\b)|$(?:\R[^\p{L}\n]*+all rights reserved\.?)?)"
)
_LIST_MARKER = r"(?m)^[^\p{L}\p{N}\n]*+(?:[0-9]{1,2}|[a-z])[.)][ \t]"
_VERSION_AFFIXES = r"(?:\b|(?<=gpl))v(?:ersion)?\.?\s*+(?=[0-9])|(?<=[0-9])\.0\b"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Each `doc_id` with its sorted `licences`, their strictest `family`, and `is_licence_text`.

    That last column says that the whole document is a licence or notice. `catalogue` has the
    columns `licence`, `family` and `text`; a family that is not in FAMILIES counts as the strictest.

    Without a match, as for a null or empty text, the list is empty and the family null. Rows that agree
    in id and text give one row, also if the id is null. No rows give no rows. A text of any length is
    read whole, and other columns are ignored.
    """
    catalogue = known_licences(docs.sparkSession) if catalogue is None else catalogue
    wording = _normalise_text(_strip_copyright_lines(lower(text_or_empty())))
    known = stage(
        catalogue.select("licence", "family", wording.alias("wording")), "licences"
    )
    known = known.filter((col("wording") != "") & col("licence").isNotNull())
    all_cued = known.filter(~_has_licence_keyword(col("wording"))).isEmpty()

    def if_cued(text: str, value: Column) -> Column:
        return when(_has_licence_keyword(col(text)), value) if all_cued else value

    texts = select_keyed_texts(docs).withColumn("text", lower("text"))
    texts = texts.withColumn(
        "text", if_cued("text", _strip_copyright_lines(col("text")))
    )
    parts = concat(array("text"), split("text", _PARAGRAPH_BREAK), split("text", r"\R"))
    parts = texts.select(
        *DOC_KEY_COLUMNS, posexplode_outer(array_distinct(parts)).alias("place", "part")
    )
    digests = parts.select(
        *DOC_KEY_COLUMNS,
        "place",
        if_cued("part", sha2(_normalise_text(col("part")), 256)).alias("digest"),
    )

    known = known.select(
        "licence", "family", sha2("wording", 256).alias("digest")
    ).distinct()
    matched = attach(
        digests, known, ["digest"], "left", length(concat_ws("", *known.columns))
    )
    strictness = pmod(
        array_position(lit(list(FAMILIES)), col("family")) - 1, len(FAMILIES) + 1
    )
    found = matched.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("licence")).alias("licences"),
        F.max(record(strictness=strictness, family="family"))["family"].alias("family"),
        bool_or(col("licence").isNotNull() & (col("place") == 0)).alias(
            "is_licence_text"
        ),
    )
    return found.drop("text_hash")


def _has_licence_keyword(text: Column) -> Column:
    return reduce(or_, [text.contains(cue) for cue in LICENCE_KEYWORDS])


def _strip_copyright_lines(lower_case: Column) -> Column:
    return regexp_replace(lower_case, _COPYRIGHT_LINE, "")


def _normalise_text(lower_case: Column) -> Column:
    """The words and numbers of a text in their usual spelling, joined by spaces."""
    spelled_out = replace(lower_case, lit("&"), lit(" and "))
    plain = regexp_replace(spelled_out, f"{_LIST_MARKER}|{_VERSION_AFFIXES}", " ")
    # With a space of its own on either side, a word can be replaced right after another.
    words = concat(lit(" "), regexp_replace(plain, r"[^\p{L}\p{N}]++", "  "), lit(" "))
    for spellings in EQUIVALENT_SPELLINGS.items():
        words = replace(
            words, *[lit(f" {spelling.replace(' ', '  ')} ") for spelling in spellings]
        )
    return trim(regexp_replace(words, " ++", " "))
