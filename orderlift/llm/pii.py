"""Masking personal data, and the terms that would give it away again.

Masking an address is of little use if the name beside it occurs nowhere else. Following Sánchez
and Batet, "C-sanitized" (JASIST 2016), a term's disclosure of a protected entity is their pointwise
mutual information as a share of the entity's information content:

    log(p(entity | term) / p(entity)) / -log(p(entity))

It is 0 for a term that says nothing about the entity, and 1 for one that settles it. The
probabilities are shares of all documents. Everything is done with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlift.llm import spans
from orderlift.llm.arrays import bind_once, with_columns_evaluated_once
from orderlift.llm.documents import PassthroughColumns, text_or_empty
from orderlift.llm.execution import skew_aware_join, settle
from orderlift.llm.identifiers import DETECTORS, Detector, find_identifiers

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<start int, end int, kind string, replacement string>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how much a term may tell about it.

    A term occurs with an entity if one document holds both, however far apart they stand. It
    is revealing if its disclosure exceeds ``max_disclosure``, be it in a single document. Its
    generalisation is its first ``prefix_chars`` characters and a star.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    prefix_chars: int = 2

    def generalised(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.prefix_chars), F.lit("*"))

    def forms(self, terms: Column) -> Column:
        """The distinct terms of an array, in lower case, and their generalisations."""
        lowered = F.transform(F.array_distinct(terms), lambda term: F.lower(term))
        return bind_once(
            lowered, lambda x: F.array_union(x, F.transform(x, self.generalised))
        )


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Rewrite ``text``, and add the ``spans`` that were replaced, sorted by start.

    A span has its ``start`` and ``end`` in the original, its ``kind`` and its ``replacement``. An
    identifier becomes its kind, such as ``[EMAIL]``, and two that overlap become both. In a
    document with an identifier, every revealing term is generalised, or removed if it is too short
    for that or its generalisation is revealing too. Other documents are unchanged, null and empty
    ones included. Ids play no part: a repeated row counts again, and gets the same result.
    """
    table = PassthroughColumns(docs)
    marked, exposed = _detect_mentions(table.rows, policy)
    revealing = settle(_find_revealing_forms(table.rows, exposed, policy))

    terms = _with_terms(exposed).select("row", F.inline("terms"))
    terms = terms.withColumn("form", F.lower("value"))
    hits = skew_aware_join(
        terms,
        settle(_choose_redaction_actions(revealing, policy)),
        ["form"],
        spread_by="row",
    )
    remedy = F.when(F.col("generalise"), policy.generalised(F.col("value"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    term_span = _build_span(F.col("start"), F.col("end"), F.lit(TERM_KIND), remedy)
    found = hits.groupBy("row").agg(F.collect_list(term_span).alias("term_spans"))

    def masked(mention: Column) -> Column:
        label = F.format_string("[%S]", mention["kind"])
        return _build_span(mention["start"], mention["end"], mention["kind"], label)

    both = F.concat(
        F.transform("mentions", masked), F.coalesce("term_spans", F.array())
    )
    planned = with_columns_evaluated_once(
        exposed.join(found, "row", "left"), spans=F.sort_array(both)
    )
    text = spans.replace_spans(text_or_empty(), F.col("spans"))
    clean = marked.filter(F.size("mentions") == 0)
    return table.restore(planned, text=text, spans=F.col("spans")).union(
        table.restore(clean, text=F.col("text"), spans=F.array().cast(_SPANS_TYPE))
    )


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Each revealing term or generalisation as ``form``, with its largest ``disclosure``.

    An entity that every document mentions carries no information, and nothing reveals it.
    """
    texts = docs.select("text")
    return _find_revealing_forms(texts, _detect_mentions(texts, policy)[1], policy)


def _detect_mentions(
    rows: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame]:
    """All rows with their ``mentions``, and a saved copy of those that have any, by ``row``."""
    marked = with_columns_evaluated_once(
        rows, mentions=find_identifiers(text_or_empty(), policy.detectors)
    )
    exposed = marked.filter(F.size("mentions") > 0)
    return marked, settle(exposed.withColumn("row", F.monotonically_increasing_id()))


def _with_terms(exposed: DataFrame) -> DataFrame:
    """Add the ``terms`` outside the mentions."""
    between = F.transform(
        spans.extract_gaps(text_or_empty(), F.col("mentions")),
        lambda gap: spans.matches(gap["value"], _TERM_PATTERN, gap["start"]),
    )
    return with_columns_evaluated_once(exposed, terms=F.flatten(between))


def _find_revealing_forms(
    rows: DataFrame, exposed: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    def forms_in(text: Column) -> Column:
        return policy.forms(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))

    # A mention that starts or ends inside a word leaves a further term behind.
    outside = F.concat_ws(
        " ", spans.extract_gaps(text_or_empty(), F.col("mentions"))["value"]
    )
    split_off = F.array_except(forms_in(outside), "forms").alias("split_off")
    worded = with_columns_evaluated_once(exposed, forms=forms_in(text_or_empty()))
    worded = settle(worded.select("row", "forms", split_off))
    every = rows.select(F.explode(forms_in(text_or_empty())).alias("form"))
    forms = every.union(worded.select(F.explode("split_off"))).groupBy("form").count()
    held = worded.select("row", F.explode(F.concat("forms", "split_off")).alias("form"))
    counted = skew_aware_join(
        held, forms.toDF("form", "with_form"), ["form"], spread_by="row"
    )

    # A form shares at most all of an entity's documents, so a commoner one cannot reveal it.
    rarity = F.lit(rows.count()) / F.col("with_entity")
    commonest = F.ceil(F.col("with_entity") * F.pow(rarity, 1 - policy.max_disclosure))
    together = counted.join(_build_entity_occurrences(exposed), "row").filter(
        F.col("with_form") <= commonest
    )
    pairs = together.groupBy("entity", "form", "with_entity", "with_form").agg(
        F.count("*").alias("with_both")
    )
    left_open = F.log(F.col("with_form") / F.col("with_both"))
    disclosure = F.max(1 - F.try_divide(left_open, F.log(rarity))).alias("disclosure")
    strongest = pairs.groupBy("form").agg(disclosure)
    return strongest.filter(F.col("disclosure") > policy.max_disclosure)


def _build_entity_occurrences(exposed: DataFrame) -> DataFrame:
    """Each ``entity`` with each ``row`` that mentions it, and their number as ``with_entity``.

    Entities of the very same rows are revealed alike, so one stands for all: a long list of
    addresses is paired with its terms once. Sets of rows are compared by a 128-bit digest.
    """
    names = F.transform("mentions", lambda x: F.concat_ws(":", x["kind"], x["entity"]))
    mentioned = settle(
        exposed.select("row", F.explode(F.array_distinct(names)).alias("entity"))
    )
    entities = mentioned.groupBy("entity").agg(
        F.count("*").alias("with_entity"),
        F.bit_xor(F.xxhash64("row")).alias("digest_high"),
        F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("digest_low"),
    )
    alike = entities.groupBy("with_entity", "digest_high", "digest_low")
    chosen = alike.agg(F.min("entity").alias("entity")).select("entity", "with_entity")
    return settle(skew_aware_join(mentioned, chosen, ["entity"], spread_by="row"))


def _choose_redaction_actions(
    revealing: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each revealing term as ``form``, and whether it is safe to ``generalise`` it."""
    form = F.col("form")
    is_wide = form.endswith("*")
    terms = revealing.filter(~is_wide).select(
        form, policy.generalised(form).alias("wide")
    )
    unsafe = revealing.filter(is_wide).select(form.alias("wide"), "disclosure")
    judged = skew_aware_join(terms, unsafe, ["wide"], "left", spread_by="form")
    is_safe = F.col("disclosure").isNull() & (F.length(form) > policy.prefix_chars)
    return judged.select(form, is_safe.alias("generalise"))


def _build_span(
    start: Column, end: Column, kind: Column, replacement: Column
) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )
