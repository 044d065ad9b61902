"""Detect and redact personal data (PII) using validation rules and learned context patterns.

Rules match email addresses, IPv4 addresses, card numbers and international phone numbers. They miss
local phone numbers, obfuscated addresses and IPv6 addresses, but these appear in similar contexts.
Rule matches therefore serve as seeds for bootstrapping (Brin, 1998; Agichtein and Gravano, 2000):

1. Each candidate identifier is an *instance*, and the words around each of its mentions produce
   four *patterns*, such as ``me on _``. Instances and patterns form a bipartite graph.
2. A pattern's confidence for a kind is the fraction of its distinct instances known to be of that
   kind.
3. Trusted patterns propagate their kind and confidence to their other instances, which may make
   more patterns trusted. Confidence only decreases with each hop, which limits semantic drift.

Only built-in Spark functions are used, so no text is sent to a Python worker.
"""

import codecs
import itertools
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubricate.functions.rows import let
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import IterationCheckpoint, ScratchDirectory, materialize


class Rule(NamedTuple):
    """A regular expression and a predicate that validates each match."""

    pattern: str
    accepts: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            digit * 2 - 9 * (digit > 4).cast("int")
        )

    reversed_digits = F.split(F.reverse(_digits(value)), "").cast("ARRAY<INT>")
    total = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_digits(value)).between(12, 19) & (total % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


# Lookbehinds anchor matches to the start of a character run, and possessive quantifiers prevent
# backtracking. This matches what the naive regexes do, in linear time and constant stack space.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": Rule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": Rule(r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": Rule(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}

_AT = r"(?:@|\x20?[(\[]at[)\]]\x20?)"
_GROUPED_NUMBER = r"\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9]){5,}+(?![\w@])"
_CODE = rf"(?<![.:/+-])(?=[A-Za-z_.:/+-]*+(?:[0-9]|{_AT}))\w++(?:(?:[.:/+-]{{1,2}}|{_AT})\w++)*+"
# Candidate identifiers: grouped digits, or a token containing a digit or an at sign.
CANDIDATE = Rule(
    rf"(?<!\w)(?:{_GROUPED_NUMBER}|{_CODE})", lambda value: F.length(value) >= 6
)

_CONTEXT_CHARS = 48
_CONTEXT_WORD = r"\p{L}+"


@dataclass(frozen=True)
class Bootstrap:
    """Parameters that control when a pattern is trusted.

    A pattern's confidence is the summed confidence of its instances of one kind, divided by its
    total instance count plus the smoothing term ``doubt``. With the defaults, five seeds out of six
    instances just pass the threshold.

    User-supplied seeds are only a small sample, so unlabeled instances with the same shape as a
    seed are excluded from the count. Three seeds can therefore validate a pattern of any frequency.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return the ``spans`` containing personal data for each (``doc_id``, ``text``) row.

    Each span has a ``start`` and exclusive ``end`` in code points, a ``kind``, a ``confidence``,
    and a ``by_rule`` flag that is true if one of ``RULES`` matched it. Spans are sorted by start,
    then rule order, and spans of different kinds may overlap. ``seeds`` (``kind``, ``value``)
    supplies known identifiers of any kind, such as a few student numbers, from which others of that
    kind are learned.

    Null and empty texts have no spans, and texts of any length are scanned in full. Every row gets
    a result, even with a null or duplicate id; duplicates add no evidence. Confidence ties go to
    the kind that sorts last alphabetically. Other columns are ignored.
    """
    joined_df = docs.select(_document()).join(
        _spans(docs, seeds, bootstrap), "document", "left"
    )
    return joined_df.select(
        "document.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(
    docs: DataFrame, seeds: DataFrame | None = None, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with its kind, such as ``[email]``.

    Overlapping spans are merged and labeled with the kind of the first. All other text, of any
    length, is preserved, as are null texts, duplicate rows and other columns regardless of name.
    """
    keyed_df = docs.select(_document(), F.struct("*").alias("row"))
    text = F.col("row.text")
    text = F.when(F.isnull("spans"), text).otherwise(_masked(text, F.col("spans")))
    joined_df = keyed_df.join(_spans(docs, seeds, bootstrap), "document", "left")
    return joined_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract rule matches and candidate identifiers from ``text``, once per ``document`` key.

    Each mention has a ``start``, ``end``, normalized ``instance``, ``patterns``, and the ``kind``
    of the matching rule (null for candidates). Candidates contained in a rule match are dropped.
    """
    text = F.col("text")
    match_cols = [
        _matches(text, kind, rule) for kind, rule in [*RULES.items(), (None, CANDIDATE)]
    ]
    matches = docs.select("document", F.inline(F.concat(*match_cols)))
    # A match's end offset is the running total of gap and match lengths for its rule.
    doc_window = Window.partitionBy("document")
    rule_window = Window.partitionBy("document", "kind").orderBy("number")
    offsets_df = (
        matches.repartition("document")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(rule_window))
        .withColumn("start", F.col("end") - F.length("value"))
        .where("accepted")
    )
    rule_end = F.max(F.when(F.isnotnull("kind"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    return (
        offsets_df.withColumn("proven_to", F.coalesce(rule_end, F.lit(0)))
        .where(F.isnotnull("kind") | (F.col("end") > F.col("proven_to")))
        .select(
            "document",
            "kind",
            "start",
            "end",
            _instance(F.col("value")),
            _patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
    )


def learn_identifiers(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: Bootstrap = Bootstrap(),
) -> DataFrame:
    """Return each labeled ``instance`` with its ``kind``, ``confidence`` and discovery ``round``.

    Rule matches and ``seeds`` form round 0. Iteration stops when a round finds no new instances.
    ``mentions`` is scanned several times, so pass a materialized DataFrame.
    """
    initial_df = mentions.select("instance", "kind")
    if seeds is not None:
        initial_df = initial_df.union(seeds.select(_instance(F.col("value")), "kind"))
    aggs = [
        F.max("kind").alias("kind"),
        F.lit(1.0).alias("confidence"),
        F.lit(0).alias("round"),
    ]
    labels = IterationCheckpoint(initial_df.dropna().groupBy("instance").agg(*aggs))
    labels.advance(labels.rows)
    with ScratchDirectory(mentions.sparkSession) as scratch:
        edges = scratch.keep(pattern_graph(mentions, bootstrap))
        shape_matches = (
            None if seeds is None else scratch.keep(_look_alikes(edges, seeds))
        )
        for round_num in itertools.count(1):
            evidence = labels.rows
            if shape_matches is not None:
                unlabeled_df = shape_matches.join(evidence, "instance", "left_anti")
                evidence = evidence.unionByName(unlabeled_df, allowMissingColumns=True)
            trusted_df = trusted_patterns(edges, evidence, bootstrap)
            by_instance = lookup(edges, trusted_df, ["pattern"], "inner").groupBy(
                "instance"
            )
            best_df = by_instance.agg(
                F.max(F.struct("confidence", "kind")).alias("best")
            )
            unseen = best_df.join(labels.rows, "instance", "left_anti")
            new = scratch.keep(
                unseen.select("instance", "best.*", F.lit(round_num).alias("round"))
            )
            if new.isEmpty():
                return labels.rows
            labels.advance(labels.rows.unionByName(new))


def pattern_graph(mentions: DataFrame, bootstrap: Bootstrap = Bootstrap()) -> DataFrame:
    """Build distinct (``pattern``, ``instance``) edges with each pattern's ``instances`` count.

    Patterns with too few instances to ever be trusted are pruned, which does not affect results.
    """
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    degree = F.col("instances")
    degrees_df = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    eligible_df = degrees_df.where(
        degree / (degree + bootstrap.doubt) >= bootstrap.min_confidence
    )
    return lookup(edges, eligible_df, ["pattern"], "inner")


def trusted_patterns(
    edges: DataFrame, labels: DataFrame, bootstrap: Bootstrap = Bootstrap()
) -> DataFrame:
    """Return the (``pattern``, ``kind``) pairs that meet the confidence threshold given ``labels``.

    Instances with null confidence are excluded from that kind's count.
    """
    # Decimal sums are exact, so row order cannot push a pattern across the threshold.
    support = F.sum(F.col("confidence").cast("DECIMAL(10, 9)")).cast("double")
    num_instances = F.max("instances") - F.count_if(F.isnull("confidence"))
    return (
        lookup(edges, labels, ["instance"], "inner")
        .groupBy("pattern", "kind")
        .agg(F.try_divide(support, num_instances + bootstrap.doubt).alias("confidence"))
        .where(F.col("confidence") >= bootstrap.min_confidence)
    )


def _spans(docs: DataFrame, seeds: DataFrame | None, bootstrap: Bootstrap) -> DataFrame:
    """Return the sorted ``spans`` for each ``document`` that has at least one."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        mentions = scratch.keep(find_mentions(docs.select(_document(), "text")))
        labels = learn_identifiers(mentions, seeds, bootstrap)
        rule_matches = mentions.where(F.isnotnull("kind")).withColumn(
            "confidence", F.lit(1.0)
        )
        candidates = mentions.where(F.isnull("kind")).drop("kind")
        learned_matches = lookup(
            candidates, labels.drop("round"), ["instance"], "inner"
        )
        all_matches = rule_matches.withColumn("by_rule", F.lit(True)).unionByName(
            learned_matches.withColumn("by_rule", F.lit(False))
        )
        rank = F.array_position(
            F.array_append(F.lit(list(RULES)), F.col("kind")), F.col("kind")
        )
        span = F.struct("start", "end", "kind", "confidence", "by_rule").alias("span")
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", rank, span)))[
            "span"
        ]
        return materialize(
            all_matches.groupBy("document").agg(sorted_spans.alias("spans"))
        )


def _look_alikes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pair each ``instance`` in the graph with every ``kind`` that has a seed of the same shape.

    A shape consists of the length, the punctuation positions and whether any letter is present.
    """
    template = F.regexp_replace("instance", r"[\p{L}0-9]", "x")
    shape = F.concat(template, F.col("instance").rlike(r"\p{L}").cast("string")).alias(
        "shape"
    )
    seed_shapes = (
        seeds.select("kind", _instance(F.col("value"))).select("kind", shape).dropna()
    )
    instances = edges.select("instance").distinct().select("instance", shape)
    return lookup(instances, seed_shapes.distinct(), ["shape"], "inner").drop("shape")


def _document() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document")


def _masked(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Fixed-width UTF-32 allows slicing without a prefix scan."""

    def replace_spans(inputs: Column) -> Column:
        utf32, ends = inputs["wide"], inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def mask_span(span: Column, index: Column) -> Column:
            placeholder = F.format_string("[%s]", span["kind"])
            prev_end, start = ends[index], span["start"]
            return F.when(
                start >= prev_end, F.concat(slice_text(prev_end, start), placeholder)
            )

        suffix = slice_text(F.array_max(ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    ends = F.array_prepend(F.sort_array(spans["end"]), 0).alias("ends")
    return let(F.struct(F.encode(text, "UTF-32").alias("wide"), ends), replace_spans)


def _matches(text: Column, kind: str | None, rule: Rule) -> Column:
    """Return a rule's matches in order, each with its preceding ``gap`` length and context."""

    def build_matches(values: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            def to_struct(value: Column, index: Column) -> Column:
                return F.struct(
                    F.lit(kind).cast("string").alias("kind"),
                    index.alias("number"),
                    value.alias("value"),
                    rule.accepts(value).alias("accepted"),
                    F.length(gaps[index]).alias("gap"),
                    F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
                )

            return F.transform(values, to_struct)

        matches = let(F.split(text, rule.pattern), with_gaps)
        return F.when(F.exists(values, rule.accepts), matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_matches)


def _instance(value: Column) -> Column:
    """Normalize an identifier by lowercasing it and removing spaces, parentheses and hyphens."""
    return F.translate(F.lower(value), " ()-", "").alias("instance")


def _patterns(before: Column, after: Column) -> Column:
    """Build context patterns: one word before, two before, one on each side, and two after."""
    left, right = (
        F.regexp_extract_all(F.lower(side), F.lit(_CONTEXT_WORD), 0)
        for side in (before, after)
    )
    last, second_last = (F.try_element_at(left, F.lit(index)) for index in (-1, -2))
    first = F.get(right, 0)
    second = F.get(right, 1)
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            F.concat(last, F.lit(" _")),
            F.concat(second_last, space, last, F.lit(" _")),
            F.concat(last, F.lit(" _ "), first),
            F.concat(F.lit("_ "), first, space, second),
        )
    )
