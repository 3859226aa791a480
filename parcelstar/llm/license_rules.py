"""Find licences in texts by their sentences.

A text becomes a sequence of identifiers: it is cut into sentences, each is
normalised, freed of names and looked up among the known sentences, and unknown ones fall away.
A rule is an ordered run of identifiers. Rules are tried in turn, and what one
has matched is no longer there for the next, so a three-clause text isn't also
reported as a two-clause one. All of this happens inside the row by SQL
functions: nothing is exploded or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.license_sentences import RULES, SENTENCES, SLOTS

#: A sentence ends at white space after its last mark, but not inside "v. 2.0", after
#: "SPDX-License-Identifier:" or after a company's "Inc.". In the first reading a line
#: break ends it too (notices often stand under unfinished text), in the second it
#: doesn't (notices are often wrapped), but a line without letters and digits does, as
#: between the paragraphs of a comment.
_END = r"(?<=[.:;!?])(?<![^A-Za-z][vV]\.)(?<!-Identifier:)(?<! (?:Inc|Ltd|Corp|Co)\.)\s+"
_LINES = _END + r"|[\r\n]+"
_WRAPPED = _END + r"|\n[^\p{L}\p{N}\n]*\n"


def _identifiers(text: Column, ends: str, sentences: Mapping[str, str]) -> Column:
    known = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    longest, shortest = max(map(len, sentences)), min(map(len, sentences))
    # Normalising shortens a sentence, by marks, line prefixes and names; only a plus sign grows, by 8 characters.
    likely = F.filter(F.split(text, ends), lambda s: F.length(s).between(shortest - 8, 2 * longest))
    plain = F.transform(likely, lambda s: F.regexp_replace(F.trim(F.regexp_replace(
        F.replace(F.lower(s), F.lit("+"), F.lit(" or later ")), "[^a-z0-9]+", " ")), SLOTS, ""))
    return F.array_compact(F.transform(plain, lambda s: F.element_at(known, s)))


def _licenses(identifiers: Column, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Licences whose rules match the sequence, as an array."""
    table = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in ids)).alias("run"))
                      for name, ids in rules))
    start = F.struct(F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">")).alias("rest"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["run"])
        return F.struct(
            F.when(hit, F.replace(state["rest"], rule["run"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
            F.when(hit, F.concat(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found"))

    return F.when(F.size(identifiers) > 0, F.aggregate(table, start, apply, lambda s: s["found"])).otherwise(
        F.array().cast("array<string>"))


def license_scan(documents: DataFrame, sentences: Mapping[str, str] = SENTENCES,
                 rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """One row per input row: ``doc_id``, ``licenses`` (distinct names in order,
    an empty array if none) and ``sentence_ids`` (the known sentences met).

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has no licence. Repeated rows each get their result, and an empty
    table gives an empty one.
    """
    read = documents.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", _identifiers(F.col("text"), _LINES, sentences).alias("lines"),
        _identifiers(F.col("text"), _WRAPPED, sentences).alias("wrapped"))
    return read.select(
        "doc_id",
        F.array_sort(F.array_union(_licenses(F.col("lines"), rules), _licenses(F.col("wrapped"), rules))).alias("licenses"),
        F.array_union("lines", "wrapped").alias("sentence_ids"))
