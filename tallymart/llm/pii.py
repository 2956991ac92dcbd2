"""Masks PII and the terms that could be used to re-identify it.

Protected entities are detected with regexes. Redacting them is not enough if a rare name or place
regularly co-occurs with one, so corpus statistics are used to measure how much each term discloses
about each entity (Sánchez and Batet, 2016). With document frequencies n over N documents, a term t
discloses this fraction of the information content of an entity e:

    PMI(e; t) / IC(e) = log(N * n(e, t) / (n(e) * n(t))) / log(N / n(e))

The score is 1 if the term never occurs without the entity. Terms at or above a threshold are
generalised wherever they occur, or redacted if the generalised form still discloses too much.

The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    forall,
    least,
    length,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tallymart.llm.frames import document_key, empty_array_if_null, left_join_sparse
from tallymart.llm.spans import let, replace_spans
from tallymart.operators.joins import filter_by_keys
from tallymart.sources.scratch import staged

_LETTER = r"[\p{L}\p{M}\p{N}]"
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class Entity:
    """A protected entity type: leftmost matches of the Java regex ``pattern`` that pass ``valid``.

    ``clue`` is a cheap prefilter regex. Texts that fail it cannot contain the entity and skip the
    slower search.
    """

    kind: str
    pattern: str
    clue: str = ""
    valid: Callable[[Column], Column] = lambda match: lit(True)


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4].|1..|.?.?)$"),
    )


def _is_card_number(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        values = [F.ascii(substring(digits, pos, 1)) - ord("0") for pos in range(1, 20)]
        doubled = [
            2 * value - when(value > 4, 9).otherwise(0) for value in values[1::2]
        ]
        return sum([*values[::2], *doubled]) % 10 == 0

    digits = _digits(match)
    return length(digits).between(12, 19) & let(lpad(digits, 19, "0"), passes_luhn)


# A match can only begin at the start of a run of its characters or at the end of the previous match.
# Anchoring there and using possessive quantifiers gives linear time and constant stack on any text.
CORE_ENTITIES = (
    Entity(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Entity(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ipv4_address
    ),
    Entity("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]", _is_card_number),
    Entity(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: length(_digits(match)).between(9, 15),
    ),
)

# The card pattern above merges a card number and an adjacent number into one long, invalid match.
_CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
_CARD_IN_LIST = f"(?=[0-9])(?:(?<=[0-9][ -]){_CARD}|{_CARD}(?=[ -][0-9]))"

PERSONAL_DATA = (
    *CORE_ENTITIES,
    Entity("listed_card", _CARD_IN_LIST, "[0-9][ -][0-9]", _is_card_number),
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and sanitising terms that disclose an entity.

    - ``threshold``: the disclosure score at or above which a term is sanitised.
    - ``context_chars``: the co-occurrence window on each side of an entity, in characters. The
      window stops at any neighbouring match.
    - ``min_contexts``: the minimum number of distinct contexts in which the two must co-occur. A
      single co-occurrence can be coincidence, and duplicate texts add no evidence.
    - ``prefix_chars``: a term is generalised to this many characters plus ``*``, as with a postal
      code, if that form discloses less than ``general_threshold``.
    """

    threshold: float = 0.99
    context_chars: int = 80
    min_contexts: int = 3
    prefix_chars: int = 3
    general_threshold: float = 0.75


def _extract_matches(texts: DataFrame, context_chars: int) -> DataFrame:
    """Extract each ``value`` matching a row's ``pattern`` in its ``text``, with span and ``context``.

    Spark does not expose match offsets, so they are computed as a running sum of match and gap
    lengths.
    """
    gaps = col("gaps")
    before = col("before")
    after = col("after")
    split_texts = texts.select(
        "key",
        "rank",
        split("text", col("pattern")).alias("gaps"),
        regexp_extract_all("text", col("pattern"), 0).alias("value"),
    )
    zipped = arrays_zip(
        "value",
        F.slice(gaps, 1, size("value")).alias("before"),
        F.slice(gaps, 2, size("value")).alias("after"),
    )
    exploded = split_texts.select("key", "rank", posexplode(zipped)).select(
        "key", "rank", "pos", "col.*"
    )
    # The padding shows whether a gap was truncated, in which case its outermost word may be partial.
    padded_width = lit(context_chars + 1)
    left = regexp_replace(
        F.right(concat(lit(" "), before), padded_width), f"^{_LETTER}*", ""
    )
    right = regexp_replace(
        F.left(concat(after, lit(" ")), padded_width), rf"{_LETTER}*\z", ""
    )
    matches = exploded.select(
        "key",
        "rank",
        "pos",
        "value",
        length(before).alias("skipped"),
        concat_ws(" ", left, right).alias("context"),
    ).distinct()
    running_window = Window.partitionBy("key", "rank").orderBy("pos")
    end = F.sum(col("skipped") + length("value")).over(running_window)
    matches = matches.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )
    return matches.drop("pos", "skipped")


def _select_by_rank(values: Sequence[Column]) -> Column:
    """Select the entry of ``values`` indexed by the ``rank`` column, without evaluating the rest."""
    return coalesce(
        *(when(col("rank") == rank, value) for rank, value in enumerate(values))
    )


def _find_entity_mentions(
    texts: DataFrame, entities: Sequence[Entity], context_chars: int
) -> DataFrame:
    """Return the valid matches of all ``entities``, with each entity's list index in ``rank``."""
    patterns = array(*(when(col("text").rlike(e.clue), e.pattern) for e in entities))
    candidates = texts.select("*", posexplode(patterns).alias("rank", "pattern"))
    matches = _extract_matches(
        candidates.filter(col("pattern").isNotNull()), context_chars
    )
    matches = matches.filter(
        _select_by_rank([entity.valid(col("value")) for entity in entities])
    )
    return matches.withColumn(
        "kind", _select_by_rank([lit(entity.kind) for entity in entities])
    )


def _words(text: Column | str) -> Column:
    return array_distinct(split(text, _SEPARATORS))


def _score_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    num_docs = lit(float(texts.count()))
    term = col("term")
    vocabulary = texts.select(explode(_words(lower("text"))).alias("term"))
    vocabulary = staged(vocabulary.groupBy("term").agg(count("*").alias("with_term")))

    hashed_mentions = mentions.select(
        "key", "context", xxhash64("rank", lower("value")).alias("entity")
    )
    entity_counts = hashed_mentions.groupBy("entity").agg(
        count_distinct("key").alias("with_entity")
    )
    entity_counts = staged(entity_counts.filter(col("with_entity") < num_docs))
    context_terms = hashed_mentions.select(
        "entity",
        "key",
        xxhash64("context").alias("context"),
        explode(_words(lower("context"))).alias("term"),
    )
    cooccurrences = (
        context_terms.filter(term != "")
        .groupBy("entity", "term")
        .agg(
            count_distinct("key").alias("together"),
            count_distinct("context").alias("met"),
        )
        .filter(least("together", "met") >= policy.min_contexts)
    )
    information_content = log(num_docs / col("with_entity"))
    disclosure = 1 + log(col("together") / col("with_term")) / information_content
    revealing_terms = (
        cooccurrences.join(entity_counts, "entity")
        # Common words co-occur with most entities but have few distinct counts, so deduplicate.
        .select("term", "together", "with_entity")
        .distinct()
        .join(vocabulary, "term")
        .filter(disclosure >= policy.threshold)
        .groupBy("term")
        .agg(
            F.max(disclosure).alias("disclosure"),
            F.min(information_content).alias("information"),
        )
    )

    # A prefix occurs in at least as many documents as its most frequent term, and cannot disclose
    # more than its own information content.
    prefix = F.left(term, lit(policy.prefix_chars)).alias("prefix")
    prefix_counts = vocabulary.groupBy(prefix).agg(
        F.max("with_term").alias("with_prefix")
    )
    prefix_disclosure = log(num_docs / col("with_prefix")) / col("information")
    can_generalise = (prefix_disclosure < policy.general_threshold) & (
        length(term) > policy.prefix_chars
    )
    replacement = when(can_generalise, concat("prefix", lit("*"))).otherwise("[TERM]")
    terms_with_prefix = revealing_terms.select("*", prefix).join(
        prefix_counts, "prefix"
    )
    return terms_with_prefix.select(
        "term", "disclosure", replacement.alias("replacement")
    )


def _term_spans(texts: DataFrame, terms: DataFrame, rank: int) -> DataFrame:
    """Find every occurrence of the materialised ``terms``. Only texts with a match are shuffled."""
    words = texts.select("key", explode(_words("text")).alias("value"))
    words = words.withColumn("term", lower("value"))
    matches = filter_by_keys(words, col("term"), terms.select("term")).join(
        terms, "term"
    )
    matches = staged(matches.select("key", "value", "replacement").distinct())

    alternation = array_join(collect_list("value"), "|")
    pattern = concat(lit(f"(?<!{_LETTER})(?:"), alternation, lit(f")(?!{_LETTER})"))
    patterns = matches.groupBy("key").agg(
        pattern.alias("pattern"), lit(rank).alias("rank")
    )
    matched_texts = filter_by_keys(texts, col("key"), matches.select("key")).join(
        patterns, "key"
    )
    return (
        _extract_matches(matched_texts, 0)
        .join(matches, ["key", "value"])
        .withColumn("kind", lit("term"))
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), "text")


def find_revealing_terms(
    docs: DataFrame,
    entities: Sequence[Entity] = PERSONAL_DATA,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Return each ``term`` that ``sanitise`` masks, with its ``disclosure`` and ``replacement``."""
    texts = _keyed_texts(docs)
    return _score_revealing_terms(
        texts,
        staged(_find_entity_mentions(texts, entities, policy.context_chars)),
        policy,
    )


def sanitise(
    docs: DataFrame,
    entities: Sequence[Entity] = PERSONAL_DATA,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add the ``spans`` of protected entities and revealing terms, and the ``sanitised_text``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` (the entity's kind,
    or ``term``) and a ``replacement``. Spans are sorted by start, then in the order of
    ``entities``, with terms last. Overlapping spans are merged and use the first one's replacement.
    Terms are runs of letters and digits, compared in lowercase.

    A null or empty text has no spans and is left unchanged. Every row is returned, regardless of
    its ``doc_id``. Rows with the same id and text count once as evidence of disclosure, but each
    counts towards a term's document frequency.
    """
    texts = _keyed_texts(docs)
    mentions = staged(_find_entity_mentions(texts, entities, policy.context_chars))
    terms = staged(_score_revealing_terms(texts, mentions, policy))

    entity_spans = mentions.withColumn(
        "replacement", concat(lit("["), upper("kind"), lit("]"))
    )
    span = struct("start", "rank", "end", "kind", "replacement")
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda s: s.dropFields("rank")
    )
    all_spans = entity_spans.unionByName(_term_spans(texts, terms, len(entities)))
    spans_by_doc = staged(all_spans.groupBy("key").agg(sorted_spans.alias("spans")))

    docs = left_join_sparse(docs, document_key(), spans_by_doc).withColumn(
        "spans", empty_array_if_null("spans")
    )
    return docs.withColumn("sanitised_text", replace_spans(col("text"), col("spans")))
